"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints that differ in at most `max_distance` bits are linked, and linked
documents form a group. Equal fingerprints are merged first. Candidates come
from the generalised pigeonhole rule: the bits are dealt into partitions, and
the distance allowed inside each partition is chosen by dynamic programming on
estimated candidate counts; two near fingerprints then agree within the
allowance of at least one partition. Where too many fingerprints share a
partition's value, they are linked through the values one bit away from them
instead, which costs a fixed number of rows each.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlens.llm.components import connected_components
from regionlens.llm.textscan import slices
from regionlens.session import run_dir

BITS = 64
# Fingerprints that may share a partition's value before the other way is taken.
FULL_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one text: the bits set in over half of its shingles' hashes.

    A-Z are lower-cased; shingles are consecutive words between ASCII white
    space, joined by a space. A shorter text is one shingle, an empty one 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), 42)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))
    n = len(tokens) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        some = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document; null text counts as empty."""
    def compute(batches):
        for batch in batches:
            for a, b, buf, offsets in slices(batch.column("text")):
                raw = buf.tobytes()
                found = np.array([fingerprint(raw[i:j], shingle_words) for i, j in zip(offsets, offsets[1:])], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(found.view(np.int64))],
                                                 names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def bit_partitions(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into `parts` partitions of near equal size, correlated bits together.

    `together[i, j]` counts the fingerprints with both bits set, of `total`.
    """
    mean = np.diag(together) / max(1, total)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs(together / max(1, total) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        own = [max(left, key=lambda b: related[b, left].sum())]
        while len(own) < size:
            own.append(max((b for b in left if b not in own), key=lambda b: related[b, own].sum()))
        left = [b for b in left if b not in own]
        out.append(sorted(own))
    return out


def allowances(together: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions and the distance allowed in each, with the least estimated work.

    The allowances plus one must add up to `max_distance` + 1 over the
    partitions used. Work is the probes sent and the pairs expected to meet.
    """
    mean = np.diag(together) / max(1, total)
    differ = 2 * mean * (1 - mean)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, max_distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in bit_partitions(together, total, parts):
            near = np.zeros(max_distance + 1)     # chance that two fingerprints differ in k of these bits
            near[0] = 1
            for p in differ[bits]:
                near[1:] = near[1:] * (1 - p) + near[:-1] * p
                near[0] *= 1 - p
            probes = np.cumsum([len(list(combinations(bits, k))) for k in range(max_distance + 1)])
            step = dict(plans)
            for used, (cost, chosen) in plans.items():
                for allowed in range(max_distance + 1 - used):
                    work = cost + total * (probes[allowed] + total * near[:allowed + 1].sum())
                    if work < step.get(used + allowed + 1, (np.inf,))[0]:
                        step[used + allowed + 1] = (work, [*chosen, (bits, allowed)])
            plans = step
        if max_distance + 1 in plans and plans[max_distance + 1][0] < best[0]:
            best = plans[max_distance + 1]
    return best[1]


def _mask(bits) -> int:
    """The signed 64-bit number with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _count_bits_together(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How often each two bits are set together, over all fingerprints, and their number."""
    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array([*range(BITS * BITS), -1]), pa.array([*total.reshape(-1), float(n)])],
                                         names=["place", "count"])

    rows = prints.select("fingerprint").mapInArrow(count, "place long, count double").groupBy("place").agg(F.sum("count")).collect()
    found = dict(map(tuple, rows))
    return np.array([found.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS), int(found.get(-1, 0))


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance` bits of each other.

    Each link joins fingerprints within that distance. Not every near pair has
    a link of its own where many are near each other, but all are connected.
    """
    together, total = _count_bits_together(prints)
    plan = allowances(together, total, max_distance)
    fp = F.col("fingerprint")

    def keyed(probing: bool) -> DataFrame:
        keys = []
        for part, (bits, allowed) in enumerate(plan):
            flips = [c for k in range(allowed + 1 if probing else 1) for c in combinations(bits, k)]
            keys += [F.struct(F.lit(part).alias("part"), fp.bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(_mask(f))).alias("value"))
                     for f in flips]
        return prints.select(fp, F.inline(F.array(*keys)))

    sizes = keyed(False).groupBy("part", "value").count().withColumn("full", F.col("count") > FULL_BUCKET).drop("count")
    index = keyed(False).join(sizes, ["part", "value"]).select("part", "value", "full", fp.alias("other"))
    near = F.bit_count(fp.bitwiseXOR(F.col("other"))) <= max_distance
    pairs = keyed(True).join(index.where("not full").drop("full"), ["part", "value"]) \
        .where(near & (fp != F.col("other"))).select(fp.alias("a"), F.col("other").alias("b"))
    crowded = keyed(True).join(sizes.where("full"), ["part", "value"], "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(_links_through_neighbours(crowded, max_distance))


def _links_through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within `max_distance` bits by the values halfway between them.

    Two fingerprints are that near exactly if some value lies within half the
    distance of one and the rest of it of the other; each value links those
    that reach it to the smallest one.
    """
    fp = F.col("fingerprint")
    near, far = max_distance // 2, max_distance - max_distance // 2

    def around(radius: int) -> Column:
        flips = [_mask(c) for k in range(radius + 1) for c in combinations(range(BITS), k)]
        return F.explode(F.transform(F.array(*map(F.lit, flips)), lambda m: fp.bitwiseXOR(m))).alias("value")

    close = prints.select(fp, around(near))
    least = close.groupBy("value").agg(F.min("fingerprint").alias("b"))
    reach = close if near == far else prints.select(fp, around(far))
    return reach.join(least, "value").where(fp != F.col("b")).select(fp.alias("a"), "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every document.

    component_id is the smallest doc_id that links of at most `max_distance`
    differing bits can reach, the document's own included. Texts without words
    share the fingerprint 0. Repeated rows stay; a null doc_id never names a
    group unless nothing else is in it. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct")
    near_links(prints, max_distance).write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"))
    named = prints.join(groups, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
