"""Suggested positions for sites whose coordinates were swapped or wrongly signed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .gold import assigned
from .spatial import containment

KEY = ["file_name", "line_number"]


def suggest_coordinates(sites: DataFrame, enriched: DataFrame, regions: DataFrame) -> DataFrame:
    """Sites without a region for which one rearrangement of their coordinates lies in a region.

    The two numbers may be swapped, change sign, or both. Sites for which no
    position fits, or several do, are left out: there is nothing to suggest, or
    no way to tell. Nothing is corrected.
    """
    lost = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .join(assigned(enriched), KEY, "left_anti").select(*KEY, "latitude", "longitude")
    lat, lon = F.col("latitude"), F.col("longitude")
    # Adding zero turns -0.0 into 0.0, so that equal positions count once.
    ways = [F.struct((a * i + 0.0).alias("y"), (b * j + 0.0).alias("x")) for a, b in ((lat, lon), (lon, lat)) for i in (1, -1) for j in (1, -1)]
    tried = lost.withColumn("way", F.explode(F.array_except(F.array(*ways[1:]), F.array(ways[0])))) \
        .select(*KEY, "latitude", "longitude", "way.x", "way.y").where("abs(x) <= 180 and abs(y) <= 90").checkpoint()
    inside = containment(tried.select("x", "y").distinct(), regions).where("within").groupBy("x", "y").agg(
        F.count("*").alias("n"), F.min("sa4_code").alias("sa4_code")).where("n = 1")
    fitting = tried.join(inside, ["x", "y"]).groupBy(*KEY, "latitude", "longitude").agg(
        F.count("*").alias("n"), F.first(F.struct("x", "y", "sa4_code")).alias("fit")).where("n = 1")
    return fitting.select(*KEY, "latitude", "longitude", F.col("fit.y").alias("suggested_latitude"),
                          F.col("fit.x").alias("suggested_longitude"), "fit.sa4_code")
