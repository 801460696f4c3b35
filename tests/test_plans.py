"""Plan shape checks: pruning reaches the scan and no step pairs all rows."""

import os

from regionlens.operators import snapshot


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_file_scan_reads_two_columns(spark, small_dir):
    recs = spark.read.parquet(os.path.join(small_dir, "site_records.parquet"))
    plan = plan_of(snapshot.current_files(recs))
    assert "ReadSchema: struct<file_name:string,retrieved_at:timestamp>" in plan


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    b = spark.read.parquet(os.path.join(small_dir, "boundaries.parquet"))
    from regionlens.operators.regions import study_regions
    plan = plan_of(study_regions(b))
    assert "PushedFilters: [IsNotNull(STE_CODE26), EqualTo(STE_CODE26,1)" in plan
    assert F is not None


def test_measures_have_no_cartesian_product(spark, small_dir):
    from regionlens.plans import report_jobs
    df = report_jobs.measure_scenarios(spark, small_dir)
    df.collect()
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
