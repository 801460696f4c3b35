"""Queries compared with their expected-result SQL run by DuckDB on the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from regionlens.operators import cleaning, findings, gold, population, snapshot, spatial
from regionlens.operators.population import PARSE_POPULATION_CELLS_SQL
from regionlens.operators.profiling import DUPLICATE_ROWS_SQL, MISSINGNESS_PATTERNS_SQL, NULL_PROFILE_SQL
from regionlens.plans import audit_jobs, coverage_jobs, site_jobs
from regionlens.sources.provenance import FILE_MANIFEST_SQL, SELECT_CURRENT_RESOURCE_SQL

CASES = [
    ("current_snapshot", site_jobs.current_snapshot, snapshot.CURRENT_SNAPSHOT_SQL),
    ("late_file_audit", site_jobs.late_file_audit, snapshot.LATE_FILE_AUDIT_SQL),
    ("landing_duplicates", site_jobs.landing_duplicates, snapshot.LANDING_DUPLICATES_SQL),
    ("null_profile", audit_jobs.null_profile, NULL_PROFILE_SQL),
    ("missingness_patterns", audit_jobs.missingness_patterns, MISSINGNESS_PATTERNS_SQL),
    ("duplicate_rows", audit_jobs.duplicate_rows, DUPLICATE_ROWS_SQL),
    ("file_manifest", audit_jobs.file_manifest, FILE_MANIFEST_SQL),
    ("parse_population_cells", coverage_jobs.parse_population_cells, PARSE_POPULATION_CELLS_SQL),
    ("select_current_resource", audit_jobs.select_current_resource, SELECT_CURRENT_RESOURCE_SQL),
    ("clean_text_fields", site_jobs.clean_text_fields, cleaning.CLEAN_TEXT_FIELDS_SQL),
    ("validate_coordinates", site_jobs.validate_coordinates, cleaning.VALIDATE_COORDINATES_SQL),
    ("validate_plugs", site_jobs.validate_plugs, cleaning.VALIDATE_PLUGS_SQL),
    ("extract_postcodes", site_jobs.extract_postcodes, cleaning.EXTRACT_POSTCODES_SQL),
    ("parse_charger_fields", site_jobs.parse_charger_fields, cleaning.PARSE_CHARGER_FIELDS_SQL),
    ("flag_colocated", site_jobs.flag_colocated, cleaning.FLAG_COLOCATED_SQL),
    ("assign_regions", coverage_jobs.assign_regions, spatial.ASSIGN_REGIONS_SQL),
    ("region_summary", coverage_jobs.region_summary, gold.REGION_SUMMARY_SQL),
    ("group_summary", coverage_jobs.group_summary, gold.GROUP_SUMMARY_SQL),
    ("operator_summary", coverage_jobs.operator_summary, gold.OPERATOR_SUMMARY_SQL),
    ("type_summary", coverage_jobs.type_summary, gold.TYPE_SUMMARY_SQL),
    ("group_share_gap", coverage_jobs.group_share_gap, findings.GROUP_SHARE_GAP_SQL),
    ("top_operators", coverage_jobs.top_operators, findings.TOP_OPERATORS_SQL),
    ("top_k_concentration", coverage_jobs.top_k_concentration, findings.TOP_K_CONCENTRATION_SQL),
    ("operator_group_share", coverage_jobs.operator_group_share, findings.OPERATOR_GROUP_SHARE_SQL),
    ("region_population_rates", coverage_jobs.region_population_rates, gold.REGION_POPULATION_RATES_SQL),
    ("build_population", coverage_jobs.build_population, population.BUILD_POPULATION_SQL),
    ("focus_region_coverage", coverage_jobs.focus_region_coverage, findings.FOCUS_REGION_COVERAGE_SQL),
    ("operator_coverage_over_time", coverage_jobs.operator_coverage_over_time,
     findings.OPERATOR_COVERAGE_OVER_TIME_SQL),
]
TABLES = ["site_records", "downloads", "population_cells", "boundaries", "crosswalk", "sidecars", "catalogue",
          "selections"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.8g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, data_root, folder_name, name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if name == "build_population" and folder_name == "odd":
        pytest.skip("a study region without geometry fails the state-total check there by design")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    df = job(spark, folder)
    cols, want = duck(folder, sql)
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(want)
