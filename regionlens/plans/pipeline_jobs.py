"""(spark, data_dir) entry points of the end-to-end runs.

They write under the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold as G
from ..operators import snapshot
from ..session import run_dir
from ..sources.tables import read_table
from . import pipeline as PL


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.refresh_all(spark, data_dir, PL.default_run_dir(spark, data_dir))


def refresh_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from the Silver tables of this input folder's run, writing
    them first if no completed run has left them."""
    base = PL.default_run_dir(spark, data_dir)
    PL.build_silver(spark, data_dir, PL.Run(spark, base))
    return PL.refresh_from_silver(spark, data_dir, f"{base}/silver", run_dir(spark, "from-silver"))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PL.Run(spark, run_dir(spark, "gold"))
    silver = PL.build_silver(spark, data_dir, run)
    pop = PL.build_population_step(spark, data_dir, run, silver, check_total=False)
    return PL.build_gold(spark, silver["enriched"], pop, silver, run)


def export_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = PL.Run(spark, run_dir(spark, "findings"))
    silver = PL.build_silver(spark, data_dir, run)
    pop = PL.build_population_step(spark, data_dir, run, silver, check_total=False)
    rates = G.region_population_rates(silver["enriched"], pop).checkpoint()
    return PL.export_findings(spark, silver["enriched"], rates, data_dir, run, silver["keys"])


def export_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density rows ordered by region code, also written as a CSV file."""
    from ..sources import sinks
    from .inputs import Inputs
    df = PL.export_density(Inputs(spark, data_dir).rates)
    sinks.write_sorted_csv(df, run_dir(spark, "density") + "/sa4_population_density_csv")
    return df


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .inputs import Inputs
    from .site_jobs import all_clean_sites
    records = read_table(spark, data_dir, "site_records")
    i = Inputs(spark, data_dir)
    e = i.enriched
    pop = i.population()
    gold = {"sa4_ev_summary": G.region_summary(e), "gcc_ev_summary": G.group_summary(e),
            "operator_ev_summary": G.operator_summary(e), "charger_type_summary": G.type_summary(e)}
    return PL.table_counts(records, all_clean_sites(spark, data_dir), snapshot.current_snapshot(records),
                           i.regions, e, pop, gold)


def verify_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.verify_round_trip(spark, data_dir, run_dir(spark, "round-trip"))
