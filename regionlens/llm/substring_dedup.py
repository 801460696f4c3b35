"""Removal of passages that occur earlier in the corpus.

A passage is a window of `min_words` consecutive words. To find repeats without
shuffling every window, short anchors are hashed only at positions of a
difference cover: whatever the two places of a repeated passage, some offset
puts an anchor of both on the cover, so both emit the same hash. Anchors that
occur once rule their surroundings out; around the others the anchor is
extended to whole windows, and the earliest window of each kind stays.

Documents are dealt into blocks of bounded size. A block sends each distinct
hash once, so a passage that a third of all documents share costs one entry
for each block, never one for each pair or document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.textscan import BLANKS, cover, slices, window_hashes, window_starts, word_hashes, words

# Difference covers by period: every difference modulo the period occurs among them.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

# Text bytes of a block, and blocks' worth of hashes compared in one group.
BLOCK_BYTES = 8 << 20
BLOCKS_PER_BUCKET = 4

_LAST = np.iinfo(np.int64).max


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a block by doc_id and text; null ids last."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def _block_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block and the index of each document's first word."""
    hashes, firsts, n = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, _, buf, offsets in slices(table["text"]):
        starts, _, first = words(buf, offsets, BLANKS)
        hashes.append(word_hashes(buf, starts, BLANKS))
        firsts.append(first[1:] + n)
        n += len(starts)
    return np.concatenate(hashes), np.concatenate(firsts)


def _pieces(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted hashes and where the run of each starts and ends."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[at], np.append(at, len(keys))


class _Rule:
    """The anchors and windows of one minimal passage length."""

    def __init__(self, min_words: int):
        self.window = min_words
        self.period = max(p for p in COVERS if p <= max(1, min_words * 2 // 3))
        self.anchor = min_words - self.period + 1
        self.on_cover = np.isin(np.arange(self.period), COVERS[self.period])

    def anchors(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the cover's anchors in documents of at least a window, and their hashes."""
        counts = np.diff(first)
        place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
        wanted = self.on_cover[place % self.period] & np.repeat(counts >= self.window, counts)
        at = np.flatnonzero(wanted[:max(0, len(hashes) - self.anchor + 1)] & window_starts(first, self.anchor))
        return at, window_hashes(hashes, self.anchor)[at]


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word of a window that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document;
    windows are judged on the input. Returns doc_id, n_words, n_removed and
    text (the kept words joined by one space). Words are separated by ASCII
    white space and compared byte by byte. A null text has no words; a null
    doc_id counts as the largest; rows with the same doc_id count in the order
    of their texts. Other columns are ignored.
    """
    rule = _Rule(min_words)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    buckets = blocks // BLOCKS_PER_BUCKET + 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")) \
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = np.unique(rule.anchors(*_block_words(_ordered(table)))[1])
        names, at = _pieces(keys, buckets)
        return pa.table({"bucket": pa.array(names), "block": pa.array(np.full(len(names), table["block"][0].as_py())),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        _, back, counts = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
        shared = np.split(counts[back] > 1, np.cumsum([len(p) for p in pieces])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "n": pa.array([len(p) for p in pieces]),
                         "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})

    def send_windows(table: pa.Table, marks: pa.Table) -> pa.Table:
        table = _ordered(table)
        hashes, first = _block_words(table)
        at, anchors = rule.anchors(hashes, first)
        _, back, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        marks = marks.sort_by("bucket")
        shared = [np.unpackbits(np.frombuffer(s, np.uint8), count=n)
                  for s, n in zip(marks["shared"].to_pylist(), marks["n"].to_pylist())]
        repeated = (counts > 1) | (np.concatenate(shared).astype(bool) if shared else False)
        near = at[repeated[back]] if len(at) else at
        reach = rule.window - rule.anchor
        starts = cover(np.maximum(near - reach, 0), reach + 1, len(hashes)) if len(near) else np.zeros(len(hashes), bool)
        valid = window_starts(first, rule.window)
        starts = np.flatnonzero(starts[:len(valid)] & valid)
        keys, index = np.unique(window_hashes(hashes, rule.window)[starts], return_index=True)
        ids = pc.fill_null(table["doc_id"], _LAST).to_numpy()
        owner = ids[np.searchsorted(first, starts[index], side="right") - 1]
        names, cut = _pieces(keys, buckets)
        return pa.table({"bucket": pa.array(names), "block": pa.array(np.full(len(names), table["block"][0].as_py())),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                         "ids": pa.array([owner[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())})

    def find_later(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys = np.concatenate(pieces)
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in table["ids"].to_pylist()])
        order = np.lexsort([ids, keys])
        later = np.zeros(len(keys), bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        later = np.split(later, np.cumsum([len(p) for p in pieces])[:-1])
        return pa.table({"block": table["block"],
                         "keys": pa.array([p[m].tobytes() for p, m in zip(pieces, later)], pa.binary())})

    def remove(table: pa.Table, later: pa.Table) -> pa.Table:
        table = _ordered(table)
        hashes, first = _block_words(table)
        valid = window_starts(first, rule.window)
        starts = np.flatnonzero(valid)
        windows = window_hashes(hashes, rule.window)[starts]
        keys, index, back = np.unique(windows, return_index=True, return_inverse=True)
        elsewhere = np.isin(keys, np.frombuffer(b"".join(later["keys"].to_pylist()), np.uint64))
        gone = elsewhere[back] | (index[back] != np.arange(len(windows)))
        covered = cover(starts[gone], rule.window, len(hashes))
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[first])
        kept = []
        for text, a, b, n in zip(table["text"], first, first[1:], removed):
            tokens = text.as_buffer().to_pybytes().split() if text.is_valid else []
            kept.append(b" ".join(compress(tokens, ~covered[a:b]) if n else tokens))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(first)), "n_removed": pa.array(removed),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = texts.groupBy("block").applyInArrow(send_anchors, "bucket long, block long, keys binary") \
        .groupBy("bucket").applyInArrow(find_shared, "block long, bucket long, n long, shared binary")
    later = texts.groupBy("block").cogroup(shared.groupBy("block")) \
        .applyInArrow(send_windows, "bucket long, block long, keys binary, ids binary") \
        .groupBy("bucket").applyInArrow(find_later, "block long, keys binary")
    return texts.groupBy("block").cogroup(later.groupBy("block")) \
        .applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
