"""Where fast charging is out of reach, and where new sites would help most.

Regions are covered with an even grid of points. Each point stands for an equal
share of its region's residents and is measured to the nearest DC site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import ALBERS
from ..functions.numbers import safe_div
from .gold import assigned, is_dc, is_existing
from .nearest import nearest_distance
from .regions import edges
from .spatial import containment

# Distance between grid points in degrees; they stand in the middle of squares of this side.
GRID_DEGREES = 1 / 16
REACH_METRES = 20_000.0
MOST_PLACES = 10


def region_grid(regions: DataFrame, step: float = GRID_DEGREES) -> DataFrame:
    """Grid points (x, y) that lie strictly inside exactly one region, with its code."""
    def places(c: str) -> Column:
        return F.sequence(F.ceil(F.col(f"{c}_min") / step - 0.5), F.floor(F.col(f"{c}_max") / step - 0.5))

    def holds_any(c: str) -> Column:
        return F.ceil(F.col(f"{c}_min") / step - 0.5) <= F.floor(F.col(f"{c}_max") / step - 0.5)
    boxes = edges(regions).where("ring = 0").groupBy("sa4_code", "part").agg(
        F.min("x1").alias("x_min"), F.max("x1").alias("x_max"), F.min("y1").alias("y_min"), F.max("y1").alias("y_max"))
    points = boxes.where(holds_any("x") & holds_any("y")).withColumn("i", F.explode(places("x"))) \
        .withColumn("j", F.explode(places("y"))).select(*[((F.col(n) + 0.5) * step).alias(c) for n, c in (("i", "x"), ("j", "y"))]).distinct()
    return containment(points, regions).where("within").groupBy("x", "y").agg(
        F.count("*").alias("n"), F.min("sa4_code").alias("sa4_code")).where("n = 1").drop("n")


def grid_distances(enriched: DataFrame, regions: DataFrame) -> DataFrame:
    """Grid points with their position in metres (X, Y) and `distance` to the nearest existing DC site.

    The distance is null if there is no such site.
    """
    def projected(lon: str, lat: str) -> list[Column]:
        return [c.alias(name) for c, name in zip(ALBERS.columns(F.col(lon), F.col(lat)), ("X", "Y"))]
    grid = region_grid(regions).select("x", "y", "sa4_code", *[c.alias("m" + n) for c, n in zip(projected("x", "y"), "XY")]).checkpoint()
    stations = assigned(enriched).where(is_existing() & is_dc()).select(*projected("longitude", "latitude"))
    near = nearest_distance(grid.select(F.col("mX").alias("X"), F.col("mY").alias("Y")), stations) \
        .select(F.col("X").alias("mX"), F.col("Y").alias("mY"), "distance")
    return grid.join(near, ["mX", "mY"], "left")


def _is_gap(reach: float) -> Column:
    return F.col("distance").isNull() | (F.col("distance") > reach)


def coverage_gaps(grid: DataFrame, population: DataFrame, reach: float = REACH_METRES) -> DataFrame:
    """How much of each region lies farther than `reach` metres from any DC site, and how many residents.

    `grid` comes from `grid_distances`. Regions too small for a grid point have
    no share.
    """
    counts = grid.groupBy("sa4_code").agg(F.count("*").alias("grid_points"), F.count_if(_is_gap(reach)).alias("gap_points"),
                                          F.max("distance").alias("max_distance_m"))
    share = safe_div(F.col("gap_points"), F.col("grid_points"))
    return population.select("sa4_code", "resident_population").join(counts, "sa4_code", "left") \
        .fillna(0, ["grid_points", "gap_points"]).withColumn("gap_share", share) \
        .select("sa4_code", "grid_points", "gap_points", "gap_share",
                (F.col("resident_population") * F.col("gap_share")).alias("gap_residents"), "max_distance_m")


def plan_dc_sites(spark: SparkSession, grid: DataFrame, population: DataFrame, reach: float = REACH_METRES,
                  most: int = MOST_PLACES) -> DataFrame:
    """Up to `most` grid points for new DC sites, each reaching the most residents still without one.

    Greedy: each step sums the unreached residents around every grid point on
    the executors; only the chosen place comes back. Ties go to the south, then
    to the west.
    """
    shares = grid.groupBy("sa4_code").agg(F.count("*").alias("n")).join(population, "sa4_code") \
        .select("sa4_code", F.floor(F.col("resident_population") / F.col("n")).alias("residents"))
    gaps = grid.where(_is_gap(reach)).join(shares, "sa4_code").where("residents > 0") \
        .select(F.col("mX").alias("gX"), F.col("mY").alias("gY"), "residents")

    def square(c: str) -> Column:
        return F.floor(F.col(c) / reach)

    def apart(x, y) -> Column:
        return F.sqrt((F.col("gX") - x) * (F.col("gX") - x) + (F.col("gY") - y) * (F.col("gY") - y))
    around = [F.explode(F.sequence(square(c) - 1, square(c) + 1)) for c in ("mX", "mY")]
    pairs = grid.withColumn("cx", around[0]).withColumn("cy", around[1]) \
        .join(gaps.withColumns({"cx": square("gX"), "cy": square("gY")}), ["cx", "cy"]) \
        .where(apart(F.col("mX"), F.col("mY")) <= reach) \
        .select("x", "y", "sa4_code", "mX", "mY", "gX", "gY", "residents").checkpoint()
    left = gaps.agg(F.sum("residents")).first()[0] or 0
    chosen = []
    for step in range(1, most + 1):
        best = pairs.groupBy("x", "y", "sa4_code", "mX", "mY").agg(F.sum("residents").alias("gained")) \
            .orderBy(F.desc("gained"), "y", "x").first()
        if best is None:
            break
        left -= best.gained
        chosen.append((step, best.x, best.y, best.sa4_code, best.gained, left))
        pairs = pairs.where(apart(best.mX, best.mY) > reach)
    return spark.createDataFrame(chosen, "step int, longitude double, latitude double, sa4_code string, "
                                         "residents_gained long, residents_left long")
