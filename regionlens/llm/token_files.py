"""Token ids of a corpus in compact binary blocks.

A token file is a Parquet file whose rows are blocks of consecutive documents.
A block holds a codebook (its token ids, most frequent first), and each token
as its place in the codebook in one to four bytes. The byte counts stand apart
from the bytes, four tokens to a control byte, so numpy decodes a whole block
by looking the control bytes up in a table. Blocks need nothing from each
other: files can be split, read in any order and rewritten one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.pieces import piece_encoder, read_tokenizer
from regionlens.llm.textscan import slices

BLOCK_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "codebook binary, control binary, data binary")

# Byte counts of the four tokens of each control byte.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Codebook, control bytes and data bytes of a block of token ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    book = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[book] = np.arange(len(book))
    places = place[ids]
    sizes = (places >= 1 << 8).astype(np.uint8) + (places >= 1 << 16) + (places >= 1 << 24)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = sizes
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = places.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]]
    return book.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(codebook: bytes, control: bytes, data: bytes, n_tokens: int) -> np.ndarray:
    """The token ids of a block."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n_tokens]
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(data, np.uint8)
    places = np.zeros(n_tokens, np.uint32)
    for k in range(4):
        more = np.flatnonzero(sizes > k)
        if not len(more):
            break
        places[more] |= raw[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(codebook, "<u4")[places]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None) -> None:
    """Encode `docs` (doc_id, text) and write them to `path` in ascending doc_id order.

    A null text counts as empty; `end_id` is added after every document. Rows
    with a null doc_id come first, repeated rows stay, other columns are
    ignored. An empty table gives an empty file.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def encode(batches):
        encoder, part, done = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b, buf, offsets in slices(batch.column("text")):
                ids, first = encoder.token_ids(buf, offsets)
                if end_id is not None:
                    ids = np.insert(ids, first[1:], end_id)
                    first = first + np.arange(len(first))
                counts = np.diff(first)
                columns = [[part], [done], [len(ids)], [batch.column("doc_id")[a:b].to_pylist()], [counts.tolist()],
                           *([x] for x in encode_block(ids))]
                done += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, _BLOCK_TYPES)], names=_BLOCK_NAMES)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


_BLOCK_NAMES = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                pa.binary(), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, part, first_token (within the part), n_tokens and ids.

    `ids` holds the token ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["codebook"], row["control"], row["data"], row["n_tokens"])
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                raw = pa.py_buffer(ids.astype("<u4").tobytes())
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["part"], np.int32)),
                     pa.array(row["first_token"] + ends - counts), pa.array(counts),
                     pa.Array.from_buffers(pa.binary(), n, [None, offsets, raw])],
                    names=["doc_id", "part", "first_token", "n_tokens", "ids"])

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(
        decode, "doc_id long, part int, first_token long, n_tokens long, ids binary")


def part_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Tokens before each part (part, before), from the blocks' counts alone."""
    parts = spark.read.schema(BLOCK_SCHEMA).parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
