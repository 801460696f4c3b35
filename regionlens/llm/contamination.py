"""Benchmark passages inside documents, found by winnowed fingerprints.

A passage is a window of consecutive words of a benchmark item. Of the word
k-grams in a window, the one with the smallest hash is its fingerprint, so
equal windows always have equal fingerprints. Benchmark and documents each
become a table of fingerprints with their windows, and the tables are joined:
where a fingerprint agrees, so must the whole window. Most fingerprints of a
document occur in no item; a bitmap of fixed size keeps them out of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionlens.llm.textscan import slices, window_hashes, window_starts, word_hashes, words
from regionlens.operators.regions import checked_broadcast
from regionlens.session import run_dir

# Words are runs of digits, ASCII letters (A-Z count as a-z) and non-ASCII characters.
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False

# Bits of the bitmap of benchmark fingerprints, a power of two. A fuller one lets more rows into the join.
BITMAP_BITS = 1 << 24
_BLOCK = 1 << 15        # bits that one `bitmap_construct_agg` holds

# A passage table larger than this, as text, is joined by a shuffle.
BROADCAST_BYTES = 16 << 20

PASSAGE = ["length", "print", "window"]


def _words(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, _, first = words(buf, offsets, SEPARATORS)
    return word_hashes(buf, starts, SEPARATORS, fold_case=True), first


def winnow(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of the window of `n` words at each position: its smallest k-gram hash."""
    k = n // 2 + 1
    grams = window_hashes(hashes, k)
    size = max(0, len(hashes) - n + 1)
    least = grams[:size].copy()
    for i in range(1, n - k + 1):
        np.minimum(least, grams[i:i + size], out=least)
    return least


def _passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of each benchmark text: length in words, fingerprint, window hash and the text's hash."""
    def run(batches):
        for batch in batches:
            for i, _, buf, offsets in slices(batch.column("text"), max_bytes=0):
                hashes, _ = _words(buf, offsets)
                n = min(window_words, len(hashes))
                if n:
                    prints = winnow(hashes, n).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(prints), n, np.int32)), pa.array(prints), pa.array(window_hashes(hashes, n).view(np.int64)),
                         pa.array([batch.column("copies")[i].as_py()] * len(prints), pa.int64())], names=[*PASSAGE, "copies"])

    # Copies of a text are scanned once.
    texts = benchmark.where("text is not null").groupBy(F.xxhash64("text").alias("copies"), "text").agg(F.lit(1)).select("text", "copies")
    return texts.mapInArrow(run, "length int, print long, window long, copies long").distinct()


def _bitmap(passages: DataFrame) -> np.ndarray:
    """Bytes with the bit of every fingerprint set; all zero without passages."""
    bit = F.col("print").bitwiseAND(F.lit(BITMAP_BITS - 1))
    blocks = passages.groupBy(F.shiftright(bit, 15).alias("block")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(_BLOCK - 1))).alias("bits"))
    bitmap = np.zeros(max(BITMAP_BITS, _BLOCK) // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"] * _BLOCK // 8:][:_BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _candidates(hashes: np.ndarray, first: np.ndarray, lengths: Sequence[int], bitmap: np.ndarray) -> pa.ListArray:
    """Per text, its windows whose fingerprint may be one of the benchmark's."""
    parts = []
    for n in lengths:
        least = winnow(hashes, n)
        change = np.flatnonzero(np.diff(least, prepend=~least[:1]))         # equal neighbours are looked up once
        bit = (least[change] & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
        known = (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        starts = np.flatnonzero(np.repeat(known, np.diff(change, append=len(least))) & window_starts(first, n))
        parts.append((np.full(len(starts), n, np.int32), least[starts], window_hashes(hashes, n, starts), starts))
    length, least, window, starts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    text = np.searchsorted(first, starts, side="right") - 1
    rows = pa.StructArray.from_arrays([pa.array(length[order]), pa.array(least[order].view(np.int64)), pa.array(window[order].view(np.int64)),
                                       pa.array(starts - first[text])], names=[*PASSAGE, "start"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, first).astype(np.int32)), rows)


def _scan(docs: DataFrame, keep: Sequence[str], lengths: Sequence[int], bitmap: np.ndarray) -> DataFrame:
    """Columns row, n_words, candidates and c0, c1, ... (those in `keep`) of all documents, written and read back."""
    kept = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text",
                       *[F.col(f"`{c}`").alias(name) for c, name in zip(keep, kept)])

    def run(batches):
        for batch in batches:
            for a, b, buf, offsets in slices(batch.column("text")):
                hashes, first = _words(buf, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(a, b - a) for c in ("row", *kept)], pa.array(np.diff(first)),
                     _candidates(hashes, first, lengths, bitmap)], names=["row", *kept, "n_words", "candidates"])

    added = StructType.fromDDL("n_words long, candidates array<struct<length: int, print: long, window: long, start: long>>")
    schema = StructType([*(f for f in rows.schema if f.name != "text"), *added])
    path = run_dir(docs.sparkSession, "contamination")
    rows.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, least_part: int = 20,
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How much of each document stands in benchmark passages of `window_words` words.

    A shorter item counts as one passage. Returns `document` (a struct of the
    columns in `keep`), n_words, n_hit (words inside any passage), items (ids
    of the items hit, as sorted strings) and contaminated: some words are hit,
    and they are at least one in `least_part` of its words. Null texts have
    no words; items without an id count towards n_hit only. Repeated documents
    stay apart, and an empty benchmark hits nothing.
    """
    passages = _passages(benchmark, window_words).checkpoint()
    lengths = sorted(r["length"] for r in passages.select("length").distinct().collect())       # `window_words` at most
    rows = _scan(docs, keep, lengths or [window_words], _bitmap(passages))

    windows = checked_broadcast(passages.select(*PASSAGE).distinct(), BROADCAST_BYTES)
    hits = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*").join(windows, PASSAGE, "left_semi").checkpoint()
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0))))
    n_hit = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))

    names = benchmark.where("text is not null and item_id is not null") \
        .select(F.xxhash64("text").alias("copies"), F.col("item_id").cast("string").alias("item")).distinct()
    items = hits.select("row", *PASSAGE).distinct().join(passages, PASSAGE).select("row", "copies").distinct() \
        .join(names, "copies").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))

    found = rows.drop("candidates").join(n_hit.join(items, "row", "left"), "row", "left")
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * least_part >= F.col("n_words"))
    return found.select(F.struct(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)]).alias("document"), "n_words",
                        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")) \
        .withColumn("contaminated", contaminated)
