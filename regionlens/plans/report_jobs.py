"""Report jobs: the site fact, saved selections and filter-aware measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import findings as FND
from ..operators import measures as M
from .inputs import Inputs


def report_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).fact


def filtered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.filtered_sites(i.fact, i.selections, cells=i.cells).select("scenario", "file_name", "line_number")


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.kpi_totals(i.cells, i.selections)


def kpi_power(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.kpi_power(i.cells, i.selections)


def kpi_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.kpi_distinct(i.cells, i.selections)


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.kpi_status(i.cells, i.selections)


def kpi_type(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.kpi_type(i.cells, i.selections)


def resident_population_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.resident_population_measure(i.rates, i.selections)


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.per_capita_rates(i.cells, i.rates, i.selections)


def measure_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.measure_scenarios(i.cells, i.rates, i.selections, FND.finding_labels(i.enriched, i.rates))


def top_n_in_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.top_n_in_selection(i.cells, i.selections)


def ranked_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.ranked_breakdown(i.cells, i.rates, i.selections)


def site_details(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return M.site_details(i.fact, i.selections, cells=i.cells)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_values(Inputs(spark, data_dir).fact)
