"""Jobs over the landed site lines: snapshots, cleaning rules and audits.

Each job takes (spark, data_dir), reads the landed tables it needs from
`data_dir` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, snapshot
from ..sources.tables import read_table

KEY = ["file_name", "line_number"]


def site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_records")


def all_clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every landed line of every file."""
    lines = snapshot.landed_lines(site_records(spark, data_dir))
    return cleaning.clean_site_lines(lines)


def current_clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the current file of each feed.

    Flags are per file, so cleaning only the current files gives the same
    rows as cleaning everything and filtering afterwards, at a fraction of
    the cost.
    """
    lines = snapshot.current_snapshot(site_records(spark, data_dir))
    return cleaning.clean_site_lines(lines.drop("feed"))


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.current_snapshot(site_records(spark, data_dir))


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sites of every landed line, written as Parquet with a CSV copy
    under the shared folder; fails when a line was dropped or duplicated."""
    from ..session import run_dir
    from ..sources import sinks
    from ..sources.tables import ValidationError
    records = site_records(spark, data_dir)
    lines = snapshot.landed_lines(records)
    out = sinks.write_table(cleaning.clean_site_lines(lines), run_dir(spark, "silver-sites") + "/sites",
                            csv_copy=True)
    expected = records.select("file_name", "line_number").distinct().count()
    if out.count() != expected:
        raise ValidationError(f"Silver sites hold {out.count()} rows for {expected} distinct lines")
    return out


def _rule_view(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    lines = snapshot.landed_lines(site_records(spark, data_dir))
    return cleaning.row_rules(lines).select(*KEY, *columns)


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_view(spark, data_dir, [
        "station_name", "station_address", "source", "operator", "lga_name",
        "operator_standardised", "address_needs_review"])


def extract_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_view(spark, data_dir, ["postcode", "address_postcode", "postcode_conflict"])


def parse_charger_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_view(spark, data_dir, [
        "charger_type", "is_upcoming", "charger_power_kw", "charger_rating_is_complex",
        "charger_power_min_kw", "charger_power_max_kw", "charger_rating_needs_review"])


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_view(spark, data_dir, [
        "latitude", "longitude", "coordinate_invalid", "coordinate_direction_suspicious"])


def validate_plugs(spark: SparkSession, data_dir: str) -> DataFrame:
    plugs = _rule_view(spark, data_dir, ["number_of_plugs", "number_of_plugs_invalid"])
    return cleaning.plug_flags(plugs).select(
        *KEY, "number_of_plugs", "number_of_plugs_invalid", "number_of_plugs_high_outlier")


def flag_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = cleaning.group_columns(cleaning.row_rules(snapshot.landed_lines(site_records(spark, data_dir))))
    return cleaning.colocation_flags(sites, sites).select(
        *KEY, cleaning.coordinate_count().alias("coordinate_record_count"), "repeated_coordinate", "potential_duplicate")


def colocated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose exact coordinate is shared, ordered by coordinate."""
    df = current_clean_sites(spark, data_dir).filter(F.col("repeated_coordinate"))
    return df.select(
        *KEY, "latitude", "longitude", "station_name", "operator", "number_of_plugs",
        "charger_type", "charger_rating_raw", "coordinate_record_count",
    ).orderBy("latitude", "longitude", "file_name", "line_number")


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.late_file_audit(site_records(spark, data_dir))


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.landing_duplicates(site_records(spark, data_dir))


def quarantined_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with unusable coordinates, written as a table for repair."""
    from ..session import run_dir
    from ..sources import sinks
    return sinks.write_table(snapshot.quarantined_sites(site_records(spark, data_dir)),
                             run_dir(spark, "quarantine") + "/quarantined_sites")


def upcoming_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.changes import upcoming_outcomes as outcomes
    return outcomes(cleaning.row_rules(snapshot.landed_lines(site_records(spark, data_dir))))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.changes import snapshot_changes as changes
    return changes(cleaning.row_rules(snapshot.landed_lines(site_records(spark, data_dir))))


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly files as one history table, from which any of them can be restored."""
    from ..operators.history import site_history as history
    from ..session import run_dir
    from ..sources import sinks
    return sinks.write_table(history(site_records(spark, data_dir)), run_dir(spark, "history") + "/site_history")
