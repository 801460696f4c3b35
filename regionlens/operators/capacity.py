"""Installed charging capacity, read from free-text ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import safe_div
from ..functions.text import WS
from .gold import assigned, is_dc, is_existing

# A group of equal chargers, such as '2 x 350 kW': how many, and the power of each.
CHARGER_GROUP = "(?i)([0-9]+)" + WS + "*x" + WS + r"*([0-9]+(?:\.[0-9]+)?)" + WS + "*kW"


def site_capacity() -> Column:
    """Capacity of a site in kW, null if unknown.

    A rating made of charger groups adds them up: '2x350kW & 2x175kW' is 1050.
    Any other number in it leaves its meaning open; then, as for a plain power,
    each plug counts with the site's single power.
    """
    rating = F.col("charger_rating_raw")
    groups = F.arrays_zip(*[F.regexp_extract_all(rating, F.lit(CHARGER_GROUP), F.lit(n)).alias(name)
                            for n, name in ((1, "chargers"), (2, "power"))])
    total = F.aggregate(groups, F.lit(0.0), lambda kw, g: kw + g["chargers"].cast("double") * g["power"].cast("double"))
    only_groups = rating.rlike(CHARGER_GROUP) & ~F.regexp_replace(rating, CHARGER_GROUP, " ").rlike("[0-9]")
    return F.when(only_groups, total).otherwise(F.col("charger_power_kw") * F.col("number_of_plugs"))


def region_capacity(enriched: DataFrame, population: DataFrame) -> DataFrame:
    """Capacity of the existing sites of every region with a population, in all and per 10,000 residents."""
    kw = F.col("kw")
    sites = assigned(enriched).where(is_existing()).select("sa4_code", is_dc().alias("dc"), site_capacity().alias("kw"))
    sums = sites.groupBy("sa4_code").agg(
        F.sum(kw).alias("capacity_kw"), F.sum(F.when(F.col("dc"), kw)).alias("dc_capacity_kw"),
        F.count(kw).alias("known_sites"), F.count_if(kw.isNull()).alias("unknown_sites"))
    full = population.select("sa4_code", "resident_population").join(sums, "sa4_code", "left").fillna(0, sums.columns[1:])
    return full.select(*sums.columns, safe_div(F.col("capacity_kw") * 10000, F.col("resident_population"))
                       .alias("capacity_per_10000_residents"))
