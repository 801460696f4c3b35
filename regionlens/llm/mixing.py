"""Mixing of sources to target weights, measured in words.

Each source gets a word budget. Whole repeats of the source fill most of a
large budget; the rest is fitted from counts of documents by exact length: a
proportional share of every length, then a bounded knapsack over the lengths
that are left, which meets the budget to the word where the lengths allow it.
Which documents of a length are taken depends only on a seeded hash of their
key, so reruns agree and no document has to be gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.session import run_dir


def word_count(text: str) -> Column:
    """Words of a text column between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: int) -> dict[str | None, float]:
    """Word budget of each source, sharing the total size by weight.

    Weights go to the sources in code point order (null last), over and over.
    No budget exceeds `max_repeats` times its source; what is cut off there is
    shared among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), list(names)
    while open_names:
        total = sum(weight[s] for s in open_names)
        full = [s for s in open_names if left * weight[s] / total > max_repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_names}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in full]
    return targets


# Rows (one for each source and length) that are sent to every task; a larger
# plan is copied SALTS times, so that a common length is spread over as many tasks.
BROADCAST_ROWS, SALTS = 1 << 20, 64

# Words that the knapsack fits at most; larger gaps are first narrowed by whole documents.
KNAPSACK_WORDS = 1 << 20


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to `budget`.

    `lengths` are positive and distinct. An even share of all lengths comes
    first and leaves a gap of a few long documents, which a bounded knapsack
    over the documents left then fills.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    if 2 * budget > total:      # easier to fit what stays out
        return counts - fit_budget(lengths, counts, total - budget)
    order = np.argsort(lengths)
    length, count = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    gap = min(max(4 * int(length[-1]), 1 << 12), KNAPSACK_WORDS)
    share = max(0, budget - gap) / max(1, total)
    take = np.minimum(np.diff(np.floor(np.cumsum(count) * share).astype(np.int64), prepend=0), count)
    missing = budget - int(length @ take)
    for i in np.flatnonzero(take)[::-1]:
        if missing >= 0:
            break
        back = min(take[i], -(missing // length[i]))
        take[i] -= back
        missing += back * length[i]
    for i in range(len(length))[::-1]:
        if missing <= gap:
            break
        more = min(count[i] - take[i], missing // length[i])
        take[i] += more
        missing -= more * length[i]
    take += _knapsack(length, count - take, int(missing))
    out = np.empty_like(take)
    out[order] = take
    return out


def _knapsack(length: np.ndarray, count: np.ndarray, room: int) -> np.ndarray:
    """Numbers of documents, at most `count` of each length, with the largest sum up to `room`."""
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    item, number = np.zeros(room + 1, np.int32), np.zeros(room + 1, np.int32)   # what first made each sum
    for i in np.flatnonzero((length <= room) & (count > 0)):
        left, size = min(int(count[i]), room // int(length[i])), 1
        while left and not reached[room]:
            size = min(size, left)
            step = size * int(length[i])
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached[new] = True
            item[new], number[new] = i, size
            left, size = left - size, size * 2
        if reached[room]:
            break
    take = np.zeros(len(length), np.int64)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        take[item[at]] += number[at]
        at -= int(number[at]) * int(length[item[at]])
    return take


def mix_sources(docs: DataFrame, key: str, source: str, size: Column, weights: Sequence[float],
                max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns `document` (a struct of all input columns), size, source_size,
    target (the source's budget) and copies (0 to `max_repeats`). Documents
    without words are never taken more than the source's whole repeats. Rows
    with the same source, size and key are taken alike. One row for each
    source passes the driver. A null source is a source of its own, and an
    empty table gives no rows. Where documents are longer than KNAPSACK_WORDS / 4
    words, whole documents narrow the gap before the knapsack fills the rest, so
    that the mix may then miss a budget that some other choice would meet.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(key))
    path = run_dir(spark, "mix")
    docs.select(F.col(source).alias("source"), size.alias("size"), order.alias("order")).write.parquet(path)
    narrow = spark.read.parquet(path)
    lengths = narrow.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = {r["source"]: r["words"] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(sizes, weights, max_repeats)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        repeats = min(max_repeats, int(targets[name] // sizes[name])) if sizes[name] else 0
        rest = round(targets[name] - repeats * sizes[name]) if repeats < max_repeats else 0
        some = group["size"].to_numpy() > 0
        extra = np.zeros(len(group), np.int64)
        extra[some] = fit_budget(group["size"].to_numpy()[some], group["n"].to_numpy()[some], rest)
        return group.assign(source_size=sizes[name], target=targets[name], repeats=repeats, extra=extra)

    plan = lengths.groupBy("source").applyInPandas(
        fit, "source string, size long, n long, source_size long, target double, repeats int, extra long")
    plan_path = run_dir(spark, "mix-plan")
    plan.write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    small = plan.count() <= BROADCAST_ROWS
    last = _last_taken(narrow, plan.where("extra > 0 and extra < n"), small).withColumnsRenamed({"source": "_source", "size": "_size"})
    plan = plan.join(last, plan["source"].eqNullSafe(last["_source"]) & (plan["size"] == last["_size"]), "left").drop("_source", "_size") \
        .withColumn("last", F.when(F.col("extra") == F.col("n"), F.lit(2**63 - 1)).otherwise(F.col("last")))
    rows = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), size.alias("size"), order.alias("order"))
    taken = F.col("repeats") + F.coalesce((F.col("order") <= F.col("last")).cast("int"), F.lit(0))
    return _join(rows, plan, small).select("document", "size", "source_size", "target", taken.alias("copies"))


def _join(rows: DataFrame, plan: DataFrame, small: bool, how: str = "inner") -> DataFrame:
    """Join rows, which have an `order`, with at most one row for each source (null equals null) and size."""
    plan = plan.withColumnsRenamed({"source": "_source", "size": "_size"})
    same = rows["source"].eqNullSafe(plan["_source"]) & (rows["size"] == plan["_size"])
    if small:
        return rows.join(F.broadcast(plan), same, how).drop("_source", "_size")
    salted = plan.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, same & (F.pmod("order", F.lit(SALTS)) == F.col("_salt")), how).drop("_source", "_size", "_salt")


def _last_taken(narrow: DataFrame, plan: DataFrame, small: bool) -> DataFrame:
    """The hash up to which documents of a source and size are taken.

    Hashes are counted in 4096 ranges first; only the range that holds the
    last document taken is ranked, so a very common size is never sorted whole.
    """
    rows = _join(narrow, plan.select("source", "size", "extra"), small) \
        .withColumn("range", F.shiftright("order", 52))
    group = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source", "size", "range").agg(F.count("*").alias("n"), F.first("extra").alias("extra")) \
        .withColumn("before", F.coalesce(F.sum("n").over(group), F.lit(0))) \
        .where("before < extra and extra <= before + n") \
        .select("source", "size", F.col("range").alias("_range"), (F.col("extra") - F.col("before")).alias("rank"))
    inside = _join(rows.select("source", "size", "range", "order"), ranges, small).where("range = _range")
    place = F.row_number().over(Window.partitionBy("source", "size").orderBy("order"))
    return inside.withColumn("place", place).where("place = rank").select("source", "size", F.col("order").alias("last"))
