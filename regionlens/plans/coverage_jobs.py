"""Jobs of the coverage workload: regions, assignment, population, Gold and
findings, each as (spark, data_dir) -> DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.rows import attach
from ..operators import audits as A
from ..operators import cleaning
from ..operators import findings as FND
from ..operators import gold as G
from ..operators import population as P
from ..operators import reach
from ..operators import regions as R
from ..operators import repair
from ..operators import spatial as S
from ..operators import snapshot
from ..operators import workbook_rates
from ..operators.capacity import region_capacity as capacity
from ..operators.changes import region_site_changes as site_changes
from ..operators.editions import edition_impact
from ..operators.hubs import charging_hubs as hubs
from ..operators.proximity import nearest_dc_distance as dc_distance
from ..operators.snapshot import month_of
from ..session import run_dir
from ..sources import workbooks
from ..sources.tables import read_table
from .audit_jobs import ingest_boundaries
from .inputs import Inputs

KEY = ["file_name", "line_number"]
ASSIGN_COLUMNS = [
    "file_name", "line_number", "latitude", "longitude", "geometry", "sa4_code", "sa4_name",
    "gcc_code", "gcc_name", "sa4_area_sqkm", "sa4_match_method", "sa4_match_distance_m",
]


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).regions


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sites with a valid coordinate, assigned to regions."""
    return Inputs(spark, data_dir).enriched


def population(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    return Inputs(spark, data_dir).population(strict)


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).rates


def build_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver regions, validated, written with geometry and SRID and
    verified to read back unchanged."""
    from ..sources import sinks
    from ..sources.tables import ValidationError
    regions = R.build_regions(read_table(spark, data_dir, "boundaries"))
    path = run_dir(spark, "silver-regions") + "/regions"
    written = sinks.write_table(regions, path)
    check = sinks.round_trip("regions", regions, written).first()
    if not check["ok"]:
        raise ValidationError(f"Silver regions do not round-trip: {check.asDict()}")
    return written


def validate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validate_regions(R.study_regions(read_table(spark, data_dir, "boundaries")))


def geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.geometry_profile(read_table(spark, data_dir, "boundaries"))


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched current sites (point geometry in SRID 4326) written under the
    shared folder, with the quarantine and tie/unmatched report and the
    assignment checks written beside them."""
    from ..sources import sinks
    i = Inputs(spark, data_dir)
    out = run_dir(spark, "enriched-sites")
    enriched = sinks.write_table(i.enriched.withColumn("srid", F.lit(config.POINT_SRID)), out + "/enriched_sites")
    sinks.write_table(quarantine_summary(spark, data_dir, inputs=i), out + "/quarantine_report")
    sinks.write_table(snapshot.quarantined_sites(i.table("site_records")), out + "/quarantined_sites")
    sinks.write_table(A.validate_assignment(enriched), out + "/assignment_checks")
    return enriched.select(*ASSIGN_COLUMNS)


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.points_table(Inputs(spark, data_dir).current_sites)


def quarantine_summary(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Current lines kept out of assignment or left unassigned, by reason.

    Reads the assignment status kept on the enriched sites, so the spatial
    join is not run a second time.
    """
    i = inputs or Inputs(spark, data_dir)
    invalid = i.current_sites.filter(F.col("coordinate_invalid")).select(F.lit("invalid_coordinate").alias("reason"))
    unassigned = i.enriched.filter(F.col("status").isin("nearest_tie", "beyond_limit", "multiple_containing")) \
        .select(F.col("status").alias("reason"))
    counts = invalid.unionByName(unassigned).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
    reasons = spark.createDataFrame(
        [("invalid_coordinate",), ("nearest_tie",), ("beyond_limit",), ("multiple_containing",)], "reason string")
    return reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def validate_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.validate_assignment(enriched(spark, data_dir))


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.match_audit(enriched(spark, data_dir))


def _strictly_outside(points: DataFrame, reg: DataFrame) -> DataFrame:
    inside = S.containment(points, reg).filter(F.col("within")).select("x", "y").distinct()
    return points.join(inside, ["x", "y"], "left_anti")


def nearest_region_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    outside = _strictly_outside(S.site_points(i.current_sites), i.regions)
    near = S.nearest_unbounded(outside, i.regions).withColumnRenamed("x", "longitude") \
        .withColumnRenamed("y", "latitude")
    valid = i.current_sites.filter(~F.col("coordinate_invalid"))
    return valid.join(near, ["longitude", "latitude"]).select(*KEY, "sa4_code", "distance_m", "tie_count")


def unmatched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    e = i.enriched.filter(F.col("sa4_match_method").isNull())
    pts = e.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()
    # Points inside several regions have no nearest region; the join leaves them null.
    near = S.nearest_unbounded(_strictly_outside(pts, i.regions), i.regions)
    near = near.select(F.col("x").alias("longitude"), F.col("y").alias("latitude"),
                       F.col("sa4_code").alias("nearest_sa4_code"), "distance_m", "tie_count")
    return e.join(near, ["longitude", "latitude"], "left").select(
        *KEY, "station_name", "latitude", "longitude", "nearest_sa4_code", "distance_m", "tie_count")


def boundary_inclusive_match(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    e = i.enriched.filter(~F.coalesce(F.col("sa4_match_method") == config.METHOD_WITHIN, F.lit(False)))
    pts = e.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()
    m = S.containment(pts, i.regions).filter(F.col("inclusive")).select(
        F.col("x").alias("longitude"), F.col("y").alias("latitude"),
        F.col("sa4_code").alias("match_code"), "on_boundary")
    return e.join(m, ["longitude", "latitude"]).select(*KEY, F.col("match_code").alias("sa4_code"), "on_boundary")


def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver population, written with a provenance sidecar (matched regions
    and state total)."""
    import json
    from ..sources import sinks
    i = Inputs(spark, data_dir)
    out = run_dir(spark, "silver-population")
    checked = P.build_population(i.table("population_cells"), i.table("crosswalk"), i.regions)
    pop = sinks.write_table(checked, out + "/population")
    meta = pop.agg(F.count(F.lit(1)).alias("n"), F.sum("resident_population").alias("t")).first()
    total = P.state_total(i.table("population_cells")).first()["state_total"]
    sinks.write_text(spark, json.dumps({"matched_regions": int(meta["n"]), "region_total": int(meta["t"] or 0),
                                        "state_total": None if total is None else int(total),
                                        "population_year": config.POPULATION_YEAR}), out + "/population_provenance")
    return pop


def parse_population_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_population_cells(read_table(spark, data_dir, "population_cells")).select(
        "state_code", "sa4_code_2021", "sa4_name", "year", "resident_population")


def validate_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return P.validate_crosswalk(i.table("crosswalk"), P.study_population(i.table("population_cells"), last_row=None), i.regions)


def reconcile_population(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return P.reconcile_population(i.population(strict=False), i.table("population_cells"),
                                  G.region_summary(i.enriched))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.region_summary(enriched(spark, data_dir))


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.group_summary(enriched(spark, data_dir))


def operator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.operator_summary(enriched(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.type_summary(enriched(spark, data_dir))


def region_population_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates(spark, data_dir)


def population_workbook_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region figures by each usable landed workbook; the unusable ones are listed beside them with the failed check."""
    i, out = Inputs(spark, data_dir), run_dir(spark, "workbook-rates")
    cells, _ = workbooks.ingest_workbooks(i.table("population_workbooks"), out)
    checks, residents = workbook_rates.check_workbooks(cells, i.table("crosswalk"), i.regions)
    checks = checks.checkpoint()
    checks.where("failed_check is not null").write.parquet(f"{out}/unusable")
    return workbook_rates.workbook_rates(checks, residents, i.population(), i.enriched)


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    e = i.enriched
    return G.reconcile_gold(i.current_sites, i.regions, e, G.region_summary(e), G.group_summary(e),
                            G.type_summary(e))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enriched(spark, data_dir)
    return G.duplicate_keys(G.region_summary(e), G.group_summary(e))


def baseline_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enriched(spark, data_dir)
    return G.baseline_rankings(G.region_summary(e), G.operator_summary(e))


def focus_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return FND.focus_region_coverage(i.enriched, i.rates)


def group_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return FND.group_share_gap(enriched(spark, data_dir))


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return FND.top_operators(enriched(spark, data_dir))


def top_k_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return FND.top_k_concentration(enriched(spark, data_dir))


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return FND.findings(i.enriched, i.rates)


def finding_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return FND.finding_labels(i.enriched, i.rates)


def regions_below_state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return FND.regions_below_state_rate(i.enriched, i.rates)


def operator_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return FND.operator_group_share(enriched(spark, data_dir))


def all_assigned_sites(spark: SparkSession, data_dir: str, inputs: Inputs) -> DataFrame:
    """Sites of every monthly file with their region; only what monthly reports need."""
    lines = snapshot.landed_lines(inputs.table("site_records"))
    sites = cleaning.row_rules(lines).select(
        *KEY, "station_name", "station_address", "operator_standardised", "is_upcoming", "charger_type", "latitude",
        "longitude", "coordinate_invalid")
    return S.assign_sites(sites.checkpoint(), inputs.regions)


def region_site_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing and DC sites gained and lost per region since the previous monthly file."""
    i = Inputs(spark, data_dir)
    return site_changes(all_assigned_sites(spark, data_dir, i), i.table("site_records"), i.regions)


def coverage_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly existing and existing-DC rates per region over every file."""
    i = Inputs(spark, data_dir)
    e = G.assigned(all_assigned_sites(spark, data_dir, i))
    e = e.withColumn("month", month_of(F.col("file_name")))
    counts = e.groupBy("month", "sa4_code").agg(
        F.count_if(G.is_existing()).alias("existing"),
        F.count_if(G.is_existing() & G.is_dc()).alias("existing_dc")).checkpoint()
    # From the file names, so that a month without assigned sites appears too.
    months = i.table("site_records").agg(F.collect_set(month_of(F.col("file_name"))).alias("months"))
    pop = i.population().select("sa4_code", "resident_population")
    grid = attach(pop, months).select("sa4_code", "resident_population", F.explode("months").alias("month"))
    out = grid.join(counts, ["month", "sa4_code"], "left").fillna({"existing": 0, "existing_dc": 0})
    return out.select(
        "month", "sa4_code", F.col("existing").cast("long"), F.col("existing_dc").cast("long"),
        (F.col("existing") * 10000.0 / F.col("resident_population")).alias("existing_per_10000"),
        (F.col("existing_dc") * 10000.0 / F.col("resident_population")).alias("dc_per_10000"))


def operator_coverage_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct regions and existing sites per operator over every file."""
    i = Inputs(spark, data_dir)
    e = all_assigned_sites(spark, data_dir, i)
    return FND.operator_coverage_over_time(e.withColumn("month", month_of(F.col("file_name"))))


def nearest_dc_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every existing site without DC charging is from the nearest DC site."""
    return dc_distance(Inputs(spark, data_dir).enriched)


def region_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed capacity of every region in kW, in all and per 10,000 residents."""
    i = Inputs(spark, data_dir)
    return capacity(i.enriched, i.population())


def charging_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing sites grouped into places, whoever operates them."""
    return hubs(Inputs(spark, data_dir).enriched)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each region, and how many residents, no DC site is near."""
    i = Inputs(spark, data_dir)
    return reach.coverage_gaps(reach.grid_distances(i.enriched, i.regions), i.population())


def plan_dc_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places where new DC sites would reach the most residents without one."""
    i = Inputs(spark, data_dir)
    return reach.plan_dc_sites(spark, reach.grid_distances(i.enriched, i.regions).checkpoint(), i.population())


def suggest_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely positions of current sites whose coordinates keep them out of every region."""
    i = Inputs(spark, data_dir)
    return repair.suggest_coordinates(i.current_sites, i.enriched, i.regions)


def boundary_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that would change region under each landed edition of the boundaries."""
    return edition_impact(ingest_boundaries(spark, data_dir), Inputs(spark, data_dir).enriched)
