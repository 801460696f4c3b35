"""What each landed population workbook would make of the regions' figures.

All workbooks are parsed and checked together, keyed by `workbook_id`, by the
rules that the population table itself has to meet. A workbook that breaks one
is reported with that rule and takes no part; the others are not affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import safe_div
from ..functions.rows import attach
from . import gold as G
from . import population as P

POPULATION_CHECKS = ["duplicate_population_key", "population_not_positive_integer"]


def check_workbooks(cells: DataFrame, crosswalk: DataFrame, regions: DataFrame,
                    state: str = config.STUDY_STATE, year: int = config.POPULATION_YEAR) -> tuple[DataFrame, DataFrame]:
    """(workbook_id, failed_check) of every workbook, null if it is usable, and
    (workbook_id, sa4_code, resident_population) as the workbooks give them.

    `cells` holds the cells of many workbooks. Two workbooks may share a file
    name, so the id takes its place while they are parsed.
    """
    cells = cells.withColumn("file_name", F.col("workbook_id").cast("string"))
    workbook = F.col("file_name").cast("long").alias("workbook_id")
    values = P.region_values(cells).where(
        (F.col("state_code") == state) & (F.col("year") == year) & (F.col("row_num") <= P.LAST_REGION_ROW))
    codes = values.groupBy(workbook, F.col("sa4_code_2021").alias("SA4_CODE_2021")).agg(
        F.count(F.lit(1)).alias("n"), F.min("resident_population").alias("resident_population"),
        F.count_if(~F.coalesce(F.col("resident_population") > 0, F.lit(False))).alias("bad"))
    codes = codes.checkpoint()
    mapping = P.study_mapping(crosswalk, regions)
    carried = mapping.select("SA4_CODE_2021", F.col("SA4_CODE_2026").alias("sa4_code")).join(codes, "SA4_CODE_2021")

    repeated = codes.groupBy("workbook_id").agg(F.max("n").alias("most"))
    sums = carried.groupBy("workbook_id").agg(
        F.count_if(F.col("bad") == 0).alias("good"), F.sum("resident_population").alias("region_total"))
    totals = P.state_totals(cells, state, year).select(workbook, "state_total")
    checked = cells.select("workbook_id").distinct().join(repeated, "workbook_id", "left") \
        .join(sums, "workbook_id", "left").join(totals, "workbook_id", "left")

    # Faults of the crosswalk itself concern every workbook alike; the population rules are checked above.
    none = values.drop("file_name").limit(0)
    faults = P.validate_crosswalk(crosswalk, none, regions).where(
        (F.col("violations") > 0) & ~F.col("check").isin(POPULATION_CHECKS)).agg(F.min("check").alias("crosswalk_fault"))
    checked = attach(attach(checked, faults), mapping.agg(F.count(F.lit(1)).alias("needed")))
    failed = F.when(F.col("crosswalk_fault").isNotNull(), F.col("crosswalk_fault")) \
        .when(F.col("most") > 1, "duplicate_population_key") \
        .when(F.coalesce("good", F.lit(0)) < F.col("needed"), "population_not_positive_integer") \
        .when(~F.coalesce(F.col("region_total") == F.col("state_total"), F.lit(False)), "state_total")
    return (checked.select("workbook_id", failed.alias("failed_check")),
            carried.select("workbook_id", "sa4_code", "resident_population"))


def workbook_rates(checks: DataFrame, residents: DataFrame, population: DataFrame, enriched: DataFrame) -> DataFrame:
    """Residents and DC sites per 10,000 residents by usable workbook and region, beside the figures in use."""
    dc = enriched.groupBy("sa4_code").agg(F.count_if(G.is_existing() & G.is_dc()).alias("dc"))
    now = population.select("sa4_code", F.col("resident_population").alias("current"))
    usable = checks.where("failed_check is null").select("workbook_id")
    rows = residents.join(usable, "workbook_id", "left_semi").join(now, "sa4_code", "left").join(dc, "sa4_code", "left")
    sites = F.coalesce("dc", F.lit(0)) * F.lit(10000.0)
    return rows.select(
        "workbook_id", "sa4_code", "resident_population",
        (F.col("resident_population") - F.col("current")).alias("population_change"),
        safe_div(sites, F.col("resident_population")).alias("dc_per_10000"),
        safe_div(sites, F.col("current")).alias("current_dc_per_10000"))
