"""How far sites are from fast charging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import ALBERS
from .gold import is_dc, is_existing
from .nearest import nearest_distance


def nearest_dc_distance(enriched: DataFrame) -> DataFrame:
    """Metres from every existing site without DC charging to the nearest existing DC site.

    Only sites with a region count. The distance is null where there is no DC
    site at all.
    """
    X, Y = ALBERS.columns(F.col("longitude"), F.col("latitude"))
    sites = enriched.where(F.col("sa4_code").isNotNull() & is_existing()) \
        .select("file_name", "line_number", "sa4_code", is_dc().alias("dc"), X.alias("X"), Y.alias("Y"))
    without = sites.where("not dc")
    near = nearest_distance(without, sites.where("dc"))
    return without.join(near, ["X", "Y"], "left") \
        .select("file_name", "line_number", "sa4_code", F.col("distance").alias("dc_distance_m"))
