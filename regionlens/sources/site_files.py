"""Landed site CSV files read from their raw bytes.

Files arrive as binary content in the landing table (byte-order marks, CRLF
endings and quoted line breaks included). Each file is parsed inside a task;
an empty field is null and a quoted empty one is an empty string. Rows are
emitted in batches, so a large file never becomes one giant row.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SOURCE_COLUMNS, SchemaError

OUTPUT_SCHEMA = "path string, record_number bigint, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
BATCH_ROWS = 10_000


def csv_records(text: str) -> Iterator[list]:
    """Records of RFC 4180 text; unquoted empty fields are None."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)


def _fields(record: list) -> list:
    """The record's 12 fields. Missing ones are null; text beyond the last stays in the last."""
    n = len(SOURCE_COLUMNS)
    if len(record) > n:
        return [*record[:n - 1], ",".join(f or "" for f in record[n - 1:])]
    return record + [None] * (n - len(record))


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            records = csv_records(bytes(content).decode("utf-8-sig"))
            if next(records, None) != SOURCE_COLUMNS:
                continue
            rows = []
            for k, record in enumerate(records, start=1):
                rows.append([path, k, *_fields(record)])
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=["path", "record_number", *SOURCE_COLUMNS])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "record_number", *SOURCE_COLUMNS])


def load_site_files(downloads: DataFrame, require: bool = True) -> DataFrame:
    """One row per data record of every landed site CSV (all text)."""
    files = downloads.filter(F.col("path").endswith(".csv")).select("path", "content")
    header = ",".join(SOURCE_COLUMNS)
    # The header is looked for in the first bytes, so no file is parsed twice.
    start = F.substring("content", 1, 2 * len(header) + 3).cast("string")
    if require and files.where(F.contains(F.replace(start, F.lit('"'), F.lit("")), F.lit(header))).isEmpty():
        raise SchemaError("no landed site file with the 12-column header was found")
    return files.mapInPandas(_parse_files, OUTPUT_SCHEMA)
