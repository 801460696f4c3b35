"""Connected components of a link table, by repeated aggregation on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: rows (node, component).

    `links` has two columns of one orderable type. Rounds of "link every
    neighbour to the smallest one" turn each component into a star; a round
    aggregates and joins on nodes, so no component is ever gathered, and each
    round's links are written to the shared folder before the next.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    before, n = None, 0
    while True:
        edges.write.parquet(f"{folder}/{n}")
        edges = spark.read.parquet(f"{folder}/{n}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before, n = state, n + 1
        edges = _to_smaller(_to_larger(edges))


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
