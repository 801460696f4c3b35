"""Cleaning rules on made-up site lines, with expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from regionlens.functions.rows import split_by_keys
from regionlens.operators import cleaning
from regionlens.operators import snapshot
from regionlens.operators.snapshot import landed_lines
from tests.helpers import site_lines


def cleaned(spark, rows):
    return [r.asDict() for r in cleaning.clean_site_lines(site_lines(spark, rows)).orderBy("file_name", "line_number").collect()]


def test_every_line_becomes_one_typed_row(spark):
    rows = [
        dict(OBJECTID=" 77", Station_name="Harbour  Car Park", Station_address="9 Quay Rd, Newtown NSW 2042",
             Operator="BP Australia", Number_of_plugs="3", Charger_Type="dc ", Charger_rating="75 kW", Latitude="-33.9",
             Longitude="151.18", LGANAME="Inner West", PCODE="2042", Source="Made up"),
        dict(Station_name="Silo", Charger_Type="upcoming", Operator="non-networked"),
        dict(),
    ]
    out = cleaned(spark, rows)
    assert [list(r) for r in out] == [cleaning.SILVER_COLUMNS] * 3
    first = out[0]
    assert (first["source_object_id"], first["station_name"], first["operator"]) == (77, "Harbour Car Park", "BP Australia")
    assert (first["operator_standardised"], first["charger_type"], first["charger_power_kw"]) == ("BP", "DC", 75.0)
    assert (out[1]["is_upcoming"], out[1]["charger_type"], out[1]["operator"]) == (True, None, "non-networked")
    assert all(r[f] is not None for r in out for f in cleaning.FLAG_COLUMNS)


@pytest.mark.parametrize("name, address, expected", [
    ("\tMill\n Lane  North ", " , Cobar, 2835,,", ("Mill Lane North", "Cobar, 2835", True, "2835")),
    (" ", "Unit 4, 12 Mill Lane, Dubbo NSW 2830", ("", "Unit 4, 12 Mill Lane, Dubbo NSW 2830", False, "2830")),
    (None, None, (None, None, False, None)),
])
def test_names_and_addresses(spark, name, address, expected):
    r = cleaned(spark, [dict(Station_name=name, Station_address=address)])[0]
    assert (r["station_name"], r["station_address"], r["address_needs_review"], r["address_postcode"]) == expected


def test_postcodes_conflict_only_if_both_are_known(spark):
    address = "12 Mill Lane, Dubbo NSW 2830"
    rows = [dict(PCODE=p, Station_address=a) for p, a in
            [("Dubbo 2830", address), ("2835", address), ("283", address), ("2835", None)]]
    assert [(r["postcode"], r["postcode_conflict"]) for r in cleaned(spark, rows)] == [
        ("2830", False), ("2835", True), (None, False), ("2835", False)]


def test_ratings_are_simple_complex_or_for_review(spark):
    rows = [dict(Charger_rating=v) for v in ("7 kW", "11", "3x120kW & 1x60kW", "fast", None)]
    out = [(r["charger_power_kw"], r["charger_power_min_kw"], r["charger_power_max_kw"], r["charger_rating_needs_review"])
           for r in cleaned(spark, rows)]
    assert out == [(7.0, None, None, False), (11.0, None, None, False), (None, 60.0, 120.0, False),
                   (None, None, None, True), (None, None, None, False)]


def test_plug_counts_against_the_fence_of_their_own_file(spark):
    # Valid counts 3, 3, 3, 5, 6, 30: quartiles 3 and 5.75, fence 9.875.
    rows = [dict(Number_of_plugs=v) for v in ("3", "3", "5", "6", "30", "3.0", "-4", "two", "1.5")]
    # A file where 30 is the rule: fence 30.
    rows += [dict(Number_of_plugs="30", file_name="sites_002_202601.csv") for _ in range(4)]
    out = cleaned(spark, rows)
    assert [r["number_of_plugs"] for r in out[:9]] == [3, 3, 5, 6, 30, 3, None, None, None]
    assert [r["number_of_plugs_invalid"] for r in out[:9]] == [False] * 6 + [True] * 3
    assert [i for i, r in enumerate(out) if r["number_of_plugs_high_outlier"]] == [4]


@pytest.mark.parametrize("latitude, longitude, invalid, suspicious", [
    ("-30.5", "149.2", False, False), (" -30 ", "180", False, False), ("-95", "149", True, False),
    ("30.5", "149.2", False, True), ("149.2", "-30.5", True, True), ("1e1", "x", True, True), (None, None, True, False),
])
def test_coordinates(spark, latitude, longitude, invalid, suspicious):
    r = cleaned(spark, [dict(Latitude=latitude, Longitude=longitude)])[0]
    assert (r["coordinate_invalid"], r["coordinate_direction_suspicious"]) == (invalid, suspicious)


def test_lines_at_one_position(spark):
    pole = dict(Operator="Evie", Number_of_plugs="1", Charger_Type="AC", Charger_rating="7 kW", Latitude="-31.5", Longitude="150.1")
    rows = [pole, pole, pole, pole | dict(Charger_rating="11 kW"), pole | dict(Latitude="-31.6"), dict(Latitude="?"), dict(Latitude="?")]
    out = cleaned(spark, rows)
    assert [r["coordinate_record_count"] for r in out] == [4, 4, 4, 4, 1, 0, 0]
    assert [r["potential_duplicate"] for r in out] == [True] * 3 + [False] * 4


def test_only_rows_with_held_keys_are_set_apart(spark):
    rows = spark.range(4000).select(F.col("id").alias("n"), F.when(F.col("id") > 0, F.col("id") / 8).alias("x"))
    held = rows.where("n % 100 = 0").checkpoint()
    near, others = split_by_keys(rows, held, ["n", "x"])
    assert near.where("n % 100 = 0").count() == 40 and near.count() < 800
    assert near.unionByName(others).exceptAll(rows).isEmpty() and near.count() + others.count() == 4000
    assert [part.count() for part in split_by_keys(rows, held.limit(0), ["n", "x"])] == [0, 4000]
    zero = spark.createDataFrame([(0.0,), (float("nan"),), (None,)], "x double")
    same = spark.createDataFrame([(-0.0,), (float("nan"),), (None,)], "x double")
    assert split_by_keys(same, zero, ["x"])[0].count() == 3


def test_lines_that_stand_alone_are_not_moved(spark):
    pole = dict(Latitude="-31.5", Longitude="150.1")
    lines = site_lines(spark, [pole, pole] + [dict(Latitude=f"-32.{n}", Longitude="150") for n in range(100, 400)])
    flagged = cleaning.colocation_flags(lines, cleaning.group_columns(cleaning.row_rules(lines)))
    assert flagged.where("repeated_coordinate").count() == 2 and flagged.count() == 302
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "_bits" in plan


def test_relanded_lines_count_once(spark):
    lines = site_lines(spark, [dict(Latitude="-31.5", Longitude="150.1", line_number=5)] * 2)
    out = cleaning.clean_site_lines(landed_lines(lines)).collect()
    assert [r["coordinate_record_count"] for r in out] == [1]


def test_cleaning_plan_has_no_python(spark):
    df = cleaning.clean_site_lines(site_lines(spark, [dict(Latitude="-33", Longitude="151")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_wide_rows_are_not_shuffled_by_file(spark):
    rules = cleaning.row_rules(site_lines(spark, [dict(Number_of_plugs=str(n)) for n in (1, 1, 2, 2, 90)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = cleaning.plug_flags(rules)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.number_of_plugs_high_outlier for r in flagged.orderBy("line_number").collect()] == [False] * 4 + [True]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_that_differ_leave_the_first_batch(spark):
    late = site_lines(spark, [dict(Operator="Late", line_number=2), dict(Operator="Alone", line_number=3)], batch_id=2)
    early = site_lines(spark, [dict(Operator="Early", line_number=2), dict(Operator="Early", line_number=None)] * 2, batch_id=1)
    found = landed_lines(late.unionByName(early).coalesce(1)).select("line_number", "Operator").collect()
    assert sorted(map(tuple, found), key=str) == [(2, "Early"), (3, "Alone"), (None, "Early")]


def test_many_relanded_lines_are_gathered_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "MOST_BROADCAST_LINES", 0)
    lines = site_lines(spark, [dict(Operator="A"), dict(Operator="B")])
    assert sorted(r["Operator"] for r in landed_lines(lines.unionByName(lines)).collect()) == ["A", "B"]


def test_lines_that_landed_once_are_not_moved_for_many_others(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "MOST_BROADCAST_LINES", 0)
    lines = site_lines(spark, [{"line_number": n} for n in range(200, 0, -1)]).coalesce(1)
    got = [r["line_number"] for r in landed_lines(lines.unionByName(lines.where("line_number = 7"))).collect()]
    assert sorted(got) == list(range(1, 201))
    # Still in landing order, but for the few that the filter takes for re-landed ones.
    assert got[:150] == sorted(got[:150], reverse=True)
