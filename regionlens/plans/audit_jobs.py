"""Profiling, landed-file provenance and archive jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import editions, profiling, snapshot
from ..session import run_dir
from ..sources import archives, provenance, shapefiles, site_files, workbooks
from ..sources.tables import read_table
from .inputs import Inputs
from .site_jobs import current_clean_sites, site_records


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(site_records(spark, data_dir))


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missingness_patterns(site_records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(site_records(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(current_clean_sites(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(current_clean_sites(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(current_clean_sites(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cardinality_profile({
        "site_records": site_records(spark, data_dir),
        "boundaries": read_table(spark, data_dir, "boundaries")})


def colocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.colocation_summary(current_clean_sites(spark, data_dir))


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.case_variants(current_clean_sites(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quality_summary(current_clean_sites(spark, data_dir))


def format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.format_audit(snapshot.current_snapshot(site_records(spark, data_dir)))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.coordinate_audit(current_clean_sites(spark, data_dir))


def top_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_records(current_clean_sites(spark, data_dir))


def approx_distinct_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_operators(Inputs(spark, data_dir).enriched)


def approx_plug_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_plug_quantiles(Inputs(spark, data_dir).enriched)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of every landed file, also written as JSON sidecar records."""
    from ..sources import sinks
    m = provenance.file_manifest(read_table(spark, data_dir, "downloads"))
    sinks.write_json_records(m, run_dir(spark, "manifest") + "/file_manifest_json")
    return m


def verify_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return provenance.verify_snapshot(read_table(spark, data_dir, "downloads"),
                                      read_table(spark, data_dir, "sidecars"))


def select_current_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    return provenance.select_current_resource(read_table(spark, data_dir, "catalogue"))


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.audit_archives(read_table(spark, data_dir, "downloads"))


def load_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_files.load_site_files(read_table(spark, data_dir, "downloads"))


def ingest_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of all landed boundary archives that verify; the rejected ones are listed beside them."""
    found, _ = shapefiles.ingest_boundaries(read_table(spark, data_dir, "boundary_archives"), run_dir(spark, "boundaries"))
    return found


def ingest_population_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all landed workbooks that verify; the rejected ones are listed beside them."""
    found, _ = workbooks.ingest_workbooks(read_table(spark, data_dir, "population_workbooks"), run_dir(spark, "workbooks"))
    return found


def reconcile_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed edition of the boundaries changes against the boundary table."""
    return editions.compare_editions(ingest_boundaries(spark, data_dir), read_table(spark, data_dir, "boundaries"))
