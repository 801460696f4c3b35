"""End-to-end runs: raw landing tables to Silver, Gold, findings and evidence.

A run is a chain of steps, each with its outputs under the run folder. A step
is logged with a fingerprint of what it read: the state of the raw tables and
the fingerprints of earlier steps. A restarted run skips every step whose log
and outputs still hold, whichever step it stopped in; a changed input redoes
the steps that depend on it and no others.
"""

from __future__ import annotations

import hashlib
import json
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.rows import combine
from ..operators import cleaning, findings as FND, gold as G, population as P, regions as R
from ..operators import snapshot, spatial as S
from ..session import shared_dir
from ..sources import provenance, archives
from ..sources import sinks
from ..sources.tables import ValidationError, read_table

GOLD_TABLES = ["sa4_ev_summary", "gcc_ev_summary", "operator_ev_summary", "charger_type_summary"]
SILVER_TABLES = ["sites", "regions", "enriched_sites"]


def default_run_dir(spark: SparkSession, data_dir: str) -> str:
    """The run folder of an input folder, under the shared folder."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/regionlens-refresh/{key}"


class Run:
    """Steps of one run folder and the log that tells which of them still hold."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.redone = []                # steps that this run did not find complete

    def path(self, *parts: str) -> str:
        return "/".join([self.out, *parts])

    def raw(self, data_dir: str, *tables: str) -> list[str]:
        """Fingerprints of landed tables: name, size and time of their files."""
        return [_hash(sinks.file_states(self.spark, f"{data_dir.rstrip('/')}/{t}.parquet")) for t in tables]

    def step(self, name: str, inputs: list[str], build) -> str:
        """Run `build` unless its outputs stand for the same inputs; return the step's fingerprint.

        `build` writes the outputs and returns the tables among them by path, or
        nothing. A stopped step is not logged as done, so it starts again.
        """
        key, log = _hash([name, *inputs]), self.path("steps", name)
        if sinks.exists(self.spark, log):
            done = sinks.read_json_text(self.spark, log)
            if done["key"] == key and done["tables"] is not None and all(
                    sinks.exists(self.spark, p) and self.spark.read.parquet(p).count() == n for p, n in done["tables"].items()):
                return key
        self.redone.append(name)
        sinks.write_text(self.spark, json.dumps({"key": key, "tables": None}), log)
        tables = {p: self.spark.read.parquet(p).count() for p in build() or ()}
        sinks.write_text(self.spark, json.dumps({"key": key, "tables": tables}), log)
        return key

    def table(self, name: str, inputs: list[str], build, csv_copy: bool = False) -> tuple[DataFrame, str]:
        """A step with one table: the table, read back, and the step's fingerprint."""
        path = self.path(name)

        def write():
            sinks.write_table(build(), path, csv_copy=csv_copy)
            return [path]
        key = self.step(name, inputs, write)
        return self.spark.read.parquet(path), key


def _hash(value) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()


def check_inputs(spark: SparkSession, data_dir: str, run: Run) -> str:
    """Verify landed files against their sidecars, and write the findings as evidence.

    A file that any earlier check of this run folder found 'ok' is reused; if it
    no longer verifies, the run fails and names it. Other faults are reported
    in the evidence and stop nothing.
    """
    downloads, sidecars = (read_table(spark, data_dir, t) for t in ("downloads", "sidecars"))
    inputs = run.raw(data_dir, "downloads", "sidecars", "catalogue")
    # One table for each state of the inputs: together they tell which files were ever found in order.
    checked = run.path("file_checks", f"inputs={_hash(inputs)[:16]}")

    def build():
        tables = {
            checked: provenance.verify_snapshot(downloads, sidecars),
            run.path("evidence", "current_resources"): provenance.select_current_resource(read_table(spark, data_dir, "catalogue")),
            run.path("evidence", "archive_audit"): archives.audit_archives(downloads),
        }
        for path, df in tables.items():
            sinks.write_table(df, path)
        sinks.write_json_records(provenance.file_manifest(downloads).drop("download_id"), run.path("evidence", "file_manifest_json"))
        status = sinks.write_table(spark.read.parquet(checked), run.path("evidence", "input_verification"))
        earlier = spark.read.parquet(run.path("file_checks")).where("status = 'ok'").select("path").distinct()
        broken = status.where("status = 'mismatch'").join(earlier, "path", "left_semi")
        named = [f"{r['path']} ({', '.join(r['reasons'])})" for r in broken.orderBy("path").limit(20).collect()]
        if named:
            raise ValidationError(f"{broken.count()} reused files no longer agree with their sidecars: {'; '.join(named)}")
        return tables
    return run.step("file_checks", inputs, build)


def build_silver(spark: SparkSession, data_dir: str, run: Run) -> dict:
    """Silver sites (all landed lines), regions and enriched current sites, with their fingerprints."""
    records = read_table(spark, data_dir, "site_records")
    landed = run.raw(data_dir, "site_records")
    sites, sites_key = run.table("silver/sites", landed, lambda: cleaning.clean_site_lines(snapshot.landed_lines(records)), csv_copy=True)
    regions, regions_key = run.table("silver/regions", run.raw(data_dir, "boundaries"),
                                     lambda: R.build_regions(read_table(spark, data_dir, "boundaries")))

    enriched, enriched_key = run.table("silver/enriched_sites", [sites_key, regions_key],
                                       lambda: S.assign_sites(snapshot.in_current_files(sites, records), regions))
    return {"sites": sites, "regions": regions, "enriched": enriched, "keys": [sites_key, regions_key, enriched_key]}


def build_population_step(spark: SparkSession, data_dir: str, run: Run, silver: dict, check_total: bool = True) -> DataFrame:
    def build():
        pop = P.build_population(read_table(spark, data_dir, "population_cells"), read_table(spark, data_dir, "crosswalk"),
                                 silver["regions"], check_total=check_total)
        pop = sinks.write_table(pop, run.path("silver/population"))
        total = P.state_total(read_table(spark, data_dir, "population_cells")).first()["state_total"]
        sinks.write_text(spark, json.dumps({
            "matched_regions": pop.count(), "state_total": total,
            "population_year": config.POPULATION_YEAR, "geography": config.POPULATION_GEOGRAPHY,
        }), run.path("silver/population_provenance"))
        return [run.path("silver/population")]
    inputs = [*run.raw(data_dir, "population_cells", "crosswalk"), silver["keys"][1], str(check_total)]
    silver["keys"] = [*silver["keys"], run.step("silver/population", inputs, build)]
    return spark.read.parquet(run.path("silver/population"))


def build_gold(spark: SparkSession, enriched: DataFrame, population: DataFrame, silver: dict,
               run: Run, silver_dir: str | None = None) -> DataFrame:
    """Register Silver by name, write the four Gold tables with population
    rates, reconcile and export; returns (table_name, row_count, site_total)."""
    silver_dir = silver_dir or run.path("silver")

    def build():
        tables = {
            "sa4_ev_summary": G.region_population_rates(enriched, population),
            "gcc_ev_summary": G.group_summary(enriched),
            "operator_ev_summary": G.operator_summary(enriched),
            "charger_type_summary": G.type_summary(enriched),
        }
        gold = {n: sinks.write_table(df, run.path("gold", n)) for n, df in tables.items()}
        rec = G.reconcile_gold(silver["sites"], silver["regions"], enriched, gold["sa4_ev_summary"],
                               gold["gcc_ev_summary"], gold["charger_type_summary"]).first()
        if not rec["ok"]:
            raise ValidationError(f"Gold tables do not reconcile with enriched sites: {rec.asDict()}")
        for n, df in gold.items():
            if sinks.write_table(df, run.path("gold_export", n)).count() != df.count():
                raise ValidationError(f"exported {n} re-reads with a different row count")
        return [run.path(kind, n) for kind in ("gold", "gold_export") for n in tables]
    silver["keys"] = [*silver["keys"], run.step("gold", silver["keys"], build)]
    for name in SILVER_TABLES:
        sinks.publish(spark, "silver", name, f"{silver_dir}/{name}")
    sinks.publish(spark, "silver", "population", run.path("silver/population"))
    counts = None
    for name in GOLD_TABLES:
        row = sinks.publish(spark, "gold", name, run.path("gold", name)).agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("charging_location_count"), F.lit(0)).cast("long").alias("site_total"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "site_total")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def findings_document(spark: SparkSession, enriched: DataFrame, rates: DataFrame, data_dir: str) -> DataFrame:
    """One row with the findings evidence as JSON; refuses non-finite numbers.

    Only the findings themselves pass the driver. Paths, checksums and sidecars
    are put together by Spark, as their number grows with the landed files.
    """
    found = FND.findings(enriched, rates)
    row = found.first()
    for k, v in row.asDict().items():
        if v is None or not math.isfinite(v):
            raise ValidationError(f"finding {k} is not a finite number: {v}")
    top = FND.top_operators(enriched).agg(F.array_sort(F.collect_list(F.struct("rank", "operator_standardised", "locations"))).alias("top"))
    top = top.select(F.to_json(F.transform("top", lambda t: F.struct(t["operator_standardised"].alias("operator_standardised"),
                                                                     t["locations"].alias("locations"))), {"ignoreNullFields": "false"}).alias("top"))
    files = provenance.file_manifest(read_table(spark, data_dir, "downloads")).groupBy("path").agg(F.max_by("sha256", "download_id").alias("sha256"))
    files = files.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("path", "sha256"))))).alias("inputs"))
    body = F.get_json_object("body", "$")
    sidecars = read_table(spark, data_dir, "sidecars").select("path", "body").distinct()
    lists = [F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.contains("path", F.lit(f"/{kind}/")), F.struct("path", body.alias("body"))))),
                                      lambda s: s["body"]), ",").alias(kind) for kind in ("sites", "population")]
    parts = combine(spark.createDataFrame([row], found.schema).select(F.to_json(F.struct("*")).alias("findings")), top, files, sidecars.agg(*lists))
    return parts.select(F.concat(
        F.lit('{"findings": '), "findings", F.lit(', "top_operators": '), "top", F.lit(', "provenance": {"sites": ['), "sites",
        F.lit('], "population": ['), "population", F.lit(']}, "inputs": '), "inputs", F.lit("}")).alias("value"))


def export_findings(spark: SparkSession, enriched: DataFrame, rates: DataFrame, data_dir: str, run: Run,
                    inputs: list[str]) -> DataFrame:
    """Write the findings JSON and the density CSV; one-row summary."""
    def build():
        findings_document(spark, enriched, rates, data_dir).coalesce(1).write.mode("overwrite").text(run.path("evidence", "findings_json"))
        density = sinks.write_table(export_density(rates), run.path("evidence", "sa4_population_density"))
        sinks.write_sorted_csv(density.orderBy("sa4_code"), run.path("evidence", "sa4_population_density_csv"))
        return [run.path("evidence", "sa4_population_density")]
    run.step("evidence", [*inputs, *run.raw(data_dir, "downloads", "sidecars")], build)
    density = spark.read.parquet(run.path("evidence", "sa4_population_density")).agg(F.count(F.lit(1)).alias("density_rows"))
    return combine(spark.read.text(run.path("evidence", "findings_json")).select(F.col("value").alias("findings_json")), density)


def export_density(rates: DataFrame) -> DataFrame:
    return rates.select(
        "sa4_code", "sa4_name", "gcc_name", "resident_population", "population_year",
        "existing_charging_location_count", "existing_dc_location_count",
        "locations_per_10000_residents", "dc_locations_per_10000_residents").orderBy("sa4_code")


def table_counts(records: DataFrame, silver_sites: DataFrame, current: DataFrame, regions: DataFrame,
                 enriched: DataFrame, population: DataFrame, gold: dict) -> DataFrame:
    """One labelled row count per raw, Silver and Gold table."""
    named = [("site_records", records), ("silver_sites", silver_sites), ("current_sites", current),
             ("regions", regions), ("assigned_sites", enriched), ("population", population),
             *[(n, gold[n]) for n in GOLD_TABLES]]
    out = None
    for n, df in named:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Full run; returns table counts of the written tables."""
    run = Run(spark, out_dir)
    check_inputs(spark, data_dir, run)
    silver = build_silver(spark, data_dir, run)
    pop = build_population_step(spark, data_dir, run, silver)
    enriched = silver["enriched"]
    build_gold(spark, enriched, pop, silver, run)
    gold = {n: spark.read.parquet(run.path("gold_export", n)) for n in GOLD_TABLES}
    export_findings(spark, enriched, gold["sa4_ev_summary"], data_dir, run, silver["keys"])
    records = read_table(spark, data_dir, "site_records")
    current = snapshot.current_snapshot(records)
    return table_counts(records, silver["sites"], current, silver["regions"], enriched, pop, gold)


def refresh_from_silver(spark: SparkSession, data_dir: str, silver_dir: str, out_dir: str) -> DataFrame:
    """Rebuild population, Gold and evidence from written Silver tables."""
    missing = [t for t in SILVER_TABLES if not sinks.exists(spark, f"{silver_dir.rstrip('/')}/{t}")]
    if missing:
        raise FileNotFoundError(f"Silver tables missing under {silver_dir}: {missing}")
    silver = {"sites": spark.read.parquet(f"{silver_dir}/sites"),
              "regions": spark.read.parquet(f"{silver_dir}/regions"),
              "enriched": spark.read.parquet(f"{silver_dir}/enriched_sites"),
              "keys": [_hash(sinks.file_states(spark, f"{silver_dir}/{t}")) for t in SILVER_TABLES]}
    run = Run(spark, out_dir)
    pop = build_population_step(spark, data_dir, run, silver)
    build_gold(spark, silver["enriched"], pop, silver, run, silver_dir)
    rates = spark.read.parquet(run.path("gold_export", "sa4_ev_summary"))
    export_findings(spark, silver["enriched"], rates, data_dir, run, silver["keys"])
    f = FND.findings(silver["enriched"], rates)
    return f.select("existing_locations", "dc_locations", "top_three_locations",
                    "nsw_dc_per_10000_residents", "hunter_dc_per_10000_residents")


def verify_round_trip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each Silver and Gold table, re-read it and compare.

    Each table is built from the ones written before it.
    """
    run, rows = Run(spark, out_dir), []

    def written(name: str, df: DataFrame) -> DataFrame:
        rows.append(sinks.write_verified(name, df, run.path("round_trip", name)))
        return spark.read.parquet(run.path("round_trip", name))
    records = read_table(spark, data_dir, "site_records")
    sites = written("clean_sites", cleaning.clean_site_lines(snapshot.landed_lines(records)))
    regions = written("build_regions", R.build_regions(read_table(spark, data_dir, "boundaries")))
    enriched = written("assign_regions", S.assign_sites(snapshot.in_current_files(sites, records), regions))
    # Storage is what is checked here; the state-total reconciliation is
    # build_population's own step.
    pop = written("build_population", P.build_population(
        read_table(spark, data_dir, "population_cells"), read_table(spark, data_dir, "crosswalk"), regions, check_total=False))
    written("sa4_ev_summary", G.region_population_rates(enriched, pop))
    written("gcc_ev_summary", G.group_summary(enriched))
    written("operator_ev_summary", G.operator_summary(enriched))
    written("charger_type_summary", G.type_summary(enriched))
    return reduce(DataFrame.unionByName, rows)
