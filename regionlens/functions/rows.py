"""Attaching one-row results to other rows without a join, and splitting rows by keys.

A one-row aggregate (a state total, a findings row) is packed into one
struct and read as a scalar subquery, so attaching it never becomes a cross
product in the physical plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame, name: str = "_one_row") -> DataFrame:
    """`df` with every column of the one-row frame `one_row` appended."""
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias(name)).scalar()
    return df.withColumn(name, packed).select(*df.columns, f"{name}.*")


def combine(*one_rows: DataFrame) -> DataFrame:
    """Columns of several one-row frames side by side, as one row."""
    out = one_rows[0]
    for r in one_rows[1:]:
        out = attach(out, r)
    return out


# Bits for each key of a key filter, and most bits in all (a broadcast of 32 MB).
BITS_PER_KEY = 16
MOST_FILTER_BITS = 1 << 28


def split_by_keys(df: DataFrame, held: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """`df` in two parts: rows whose keys may be in `held`, and rows whose keys certainly are not.

    `held` is read twice, so it should be stored. Its keys set bits by their
    hash; the bits are broadcast, and no row of `df` is moved. A few other rows
    hit the same bits, so the first part still has to be joined by its keys.
    """
    bits = min(max(BITS_PER_KEY * held.count(), 1), MOST_FILTER_BITS)
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    block, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    # Dealt out by block first, so that each block is put together in one place.
    marks = held.select(block.alias("_block"), at.alias("_at")).repartition("_block") \
        .groupBy("_block").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))
    marked = df.join(F.broadcast(marks), block == F.col("_block"), "left")
    return marked.where(hit).select(*df.columns), marked.where(~hit).select(*df.columns)
