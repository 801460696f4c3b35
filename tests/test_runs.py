"""Steps of end-to-end runs: what a restart repeats, and what stops a run."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from regionlens.functions.geometry import shortest_decimal
from regionlens.operators.profiling import approx_distinct_operators
from regionlens.plans import pipeline
from regionlens.sources.tables import ValidationError
from tests.helpers import box, regions, site_lines


def test_a_run_stopped_after_gold_redoes_only_the_evidence(spark, small_dir, tmp_path, monkeypatch):
    runs, start = [], pipeline.Run.__init__

    def remember(self, *args):
        start(self, *args)
        runs.append(self)
    monkeypatch.setattr(pipeline.Run, "__init__", remember)

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "findings_document", stop)
        with pytest.raises(KeyboardInterrupt):
            pipeline.refresh_all(spark, small_dir, str(tmp_path))
    counts = {r["table_name"]: r["row_count"] for r in pipeline.refresh_all(spark, small_dir, str(tmp_path)).collect()}
    assert runs[0].redone == ["file_checks", "silver/sites", "silver/regions", "silver/enriched_sites", "silver/population", "gold", "evidence"]
    assert runs[1].redone == ["evidence"]
    assert spark.table("silver.sites").count() == counts["silver_sites"] > counts["assigned_sites"] > 0
    document = json.loads(spark.read.text(str(tmp_path / "evidence" / "findings_json")).first()[0])
    assert len(document["findings"]) == 21 and len(document["top_operators"]) == 3
    assert len(document["inputs"]) == spark.read.parquet(f"{small_dir}/downloads.parquet").select("path").distinct().count()


def test_a_changed_input_redoes_the_steps_that_depend_on_it(spark, tmp_path):
    def run(first, second):
        r = pipeline.Run(spark, str(tmp_path))
        a, key_a = r.table("a", [first], lambda: spark.range(3))
        b, key_b = r.table("b", [second], lambda: spark.range(4))
        r.table("sum", [key_a, key_b], lambda: a.union(b))
        r.table("only_b", [key_b], lambda: b)
        return r.redone
    assert run("1", "1") == ["a", "b", "sum", "only_b"]
    assert run("1", "1") == []
    assert run("2", "1") == ["a", "sum"]
    assert run("2", "2") == ["b", "sum", "only_b"]


def test_lines_of_older_files_are_not_moved_to_find_current_sites(spark, tmp_path, monkeypatch):
    names = [f"sites_001_20260{month}.csv" for month in (1, 2)]
    lines = [site_lines(spark, [dict(Latitude="-33", Longitude="151")] * 2, name, dt.datetime(2026, month, 5)) for month, name in enumerate(names, 1)]
    lines[0].unionByName(lines[1]).write.parquet(str(tmp_path / "site_records.parquet"))
    regions(spark, [("101", "1GSYD", [box(150, -34, 152, -32)])]).write.parquet(str(tmp_path / "boundaries.parquet"))
    given = []
    monkeypatch.setattr(pipeline.R, "build_regions", lambda boundaries: boundaries)
    monkeypatch.setattr(pipeline.S, "assign_sites", lambda sites, _: given.append(sites) or sites)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pipeline.build_silver(spark, str(tmp_path), pipeline.Run(spark, str(tmp_path / "run")))
        plan = given[0]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r["file_name"] for r in given[0].collect()] == names[1:] * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _land(spark, folder, files):
    """Landed files and sidecars, made up for the test: (name, content, checksum noted at download)."""
    now = dt.datetime(2026, 3, 1)
    rows = [(i, f"landing/{name}.csv", bytearray(content, "utf8"), now) for i, (name, content, _) in enumerate(files)]
    spark.createDataFrame(rows, "download_id long, path string, content binary, modified_at timestamp").write.parquet(f"{folder}/downloads.parquet")
    notes = [(f"landing/{name}.metadata.json", json.dumps({
        "sha256": checksum, "file_size_bytes": len(content), "local_filename": f"{name}.csv", "source_url": "http://example.com/"}))
        for name, content, checksum in files]
    spark.createDataFrame(notes, "path string, body string").write.parquet(f"{folder}/sidecars.parquet")
    spark.createDataFrame([], "dataset_id string, fetched_at timestamp, body string").write.parquet(f"{folder}/catalogue.parquet")
    return str(folder)


def test_a_reused_file_that_no_longer_verifies_stops_the_run(spark, tmp_path):
    good = hashlib.sha256(b"sites").hexdigest()
    first = _land(spark, tmp_path / "first", [("kept", "sites", good), ("never_ok", "sites", "0")])
    damaged = _land(spark, tmp_path / "second", [("kept", "sitez", good), ("never_ok", "sites", "1")])
    run = pipeline.Run(spark, str(tmp_path / "run"))
    pipeline.check_inputs(spark, first, run)
    for _ in range(2):                              # a restart does not get past it either
        with pytest.raises(ValidationError, match=r"1 reused files .*landing/kept.csv \(sha256\)$"):
            pipeline.check_inputs(spark, damaged, run)
    status = {r["path"]: r["status"] for r in spark.read.parquet(run.path("evidence", "input_verification")).collect()}
    assert status == {"landing/kept.csv": "mismatch", "landing/never_ok.csv": "mismatch"}


def test_numbers_keep_every_digit_without_an_exponent(spark):
    values = {0.0001234567890123456: "0.0001234567890123456", -1.5e-7: "-0.00000015", 1e-300: "0." + "0" * 299 + "1", 1.5e7: "15000000",
              12345678.9: "12345678.9", -2.5e20: "-250000000000000000000", 151.2: "151.2", -33.0: "-33", 0.0: "0"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal(F.col("v")).alias("text")).collect()
    assert {r["v"]: r["text"] for r in rows} == values
    assert all(float(r["text"]) == r["v"] for r in rows)


def test_a_blank_operator_label_counts(spark):
    sites = spark.createDataFrame([("1", ""), ("1", "a"), ("1", "b"), ("2", ""), ("3", None), (None, "c")], "sa4_code string, operator_standardised string")
    assert {r[0]: tuple(r)[1:] for r in approx_distinct_operators(sites).collect()} == {"1": (3, 3), "2": (1, 1), "3": (0, 1)}
