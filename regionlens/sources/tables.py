"""Landed tables of the coverage workload and their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 12 text columns of a registry snapshot file, in file order.
SOURCE_COLUMNS = [
    "OBJECTID",
    "Station_name",
    "Station_address",
    "Operator",
    "Number_of_plugs",
    "Charger_Type",
    "Charger_rating",
    "Latitude",
    "Longitude",
    "LGANAME",
    "PCODE",
    "Source",
]

# Landing metadata that precedes the source columns in the landed table.
LANDING_COLUMNS = ["batch_id", "file_name", "retrieved_at", "line_number"]

# Attribute columns of a boundary feature, in published order.
BOUNDARY_ATTRIBUTES = [
    "SA4_CODE26",
    "SA4_NAME26",
    "GCC_CODE26",
    "GCC_NAME26",
    "STE_CODE26",
    "STE_NAME26",
    "AREASQKM26",
]


class SchemaError(ValueError):
    """Raised when an input lacks required columns or has the wrong CRS."""


class ValidationError(ValueError):
    """Raised by strict jobs when a validation reports violations."""


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               require_rows: bool = False) -> DataFrame:
    """Read one landed table stored as `<data_dir>/<name>.parquet`.

    `columns` projects (and is checked against the schema); `require_rows`
    rejects an empty table with one short job.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        require_columns(df, columns, name)
        df = df.select(*columns)
    if require_rows and df.isEmpty():
        raise ValidationError(f"{name} has no rows")
    return df


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail when any of `columns` is absent from `df` (schema only, no job)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} lacks required columns: {missing}")
