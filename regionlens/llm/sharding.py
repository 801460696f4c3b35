"""Assignment of records to weighted shards by rendezvous hashing.

Every record scores each shard from a hash of its key and the shard's number,
and goes to the shard with the best score. A new shard only takes the records
that score best there; all others stay. The work is a projection; only the
numbering inside the shards moves rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs that each shard is numbered in; their counts are the only shared state.
RUNS = 1024


def _best(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) with the highest weighted score for `key`."""
    scores = []
    for shard, weight in enumerate(weights):
        # A uniform number in (0, 1) from the upper 53 bits of the hash.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        scores.append(F.struct((-F.lit(float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def assign_shards(docs: DataFrame, key: str, weights: Sequence[float], grown_weights: Sequence[float] | None = None) -> DataFrame:
    """Put every row into a shard and number the rows of each shard without gaps.

    Returns `document` (a struct of all input columns), shard, slot (from 0 in
    each shard) and grown_shard: the shard under `grown_weights`, or null
    without them. Rows with equal keys share a shard, and so do all rows
    with a null key. An empty table gives no rows.
    """
    run = F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(RUNS)).alias("run")
    shard = _best(F.col(key), weights).alias("shard")
    grown = _best(F.col(key), grown_weights) if grown_weights else F.lit(None).cast("int")
    rows = docs.select(F.struct("*").alias("document"), F.col(key).alias("key"), shard, run, grown.alias("grown_shard"))
    # At most shards x RUNS rows, so a broadcast is safe at any size.
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = docs.select(shard, run).groupBy("shard", "run").count() \
        .select("shard", "run", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key")) - 1
    return rows.withColumn("place", place).join(F.broadcast(runs), ["shard", "run"]) \
        .select("document", "shard", (F.col("before") + F.col("place")).alias("slot"), "grown_shard")
