"""Monthly files: changes between them, lines split over runs, and runs that notice new input."""

import os

import pytest
from pyspark.sql import functions as F

from regionlens.operators import audits, changes, cleaning, measures, ordering, snapshot
from regionlens.sources.tables import ValidationError
from regionlens.streaming import current, ingest
from tests.helpers import box, regions, site_lines
from tests.test_measures import fact, selections

JANUARY, FEBRUARY = "north_202601.csv", "north_202602.csv"


def monthly_lines(spark):
    """Made-up lines: A is listed twice at first, B changes hands, C opens, and some lines have no name."""
    def line(name, month, **fields):
        return dict(Station_name=name, Station_address=name and "1 Road", file_name=month, **fields)

    return site_lines(spark, [
        line("A", JANUARY), line("a", JANUARY), line("B", JANUARY, Operator="Evie"), line("C", JANUARY, Charger_Type="Upcoming"),
        line(None, JANUARY), line("A", FEBRUARY), line("B", FEBRUARY, Operator="Jolt"), line("C", FEBRUARY, Charger_Type="AC"),
        line(None, FEBRUARY), line(None, FEBRUARY, Operator="Evie"),
    ])


def test_changes_count_every_line(spark):
    rows = changes.snapshot_changes(cleaning.row_rules(monthly_lines(spark))).collect()
    assert [r.asDict() for r in rows] == [dict(
        feed="north", previous_file=JANUARY, file_name=FEBRUARY, sites_previous=5, sites_current=5, added=1, removed=1,
        changed=2, unchanged=2)]


def test_announced_sites_are_followed(spark):
    later = site_lines(spark, [dict(Station_name=n, Charger_Type="Upcoming", file_name=f) for n, f in
                               [("D", JANUARY), ("E", FEBRUARY), ("E", "north_202701.csv")]])
    lines = monthly_lines(spark).unionByName(later)
    found = {r["station_name"]: tuple(r)[3:] for r in changes.upcoming_outcomes(cleaning.row_rules(lines)).collect()}
    assert found == {"c": ("202601", "202602", 1, "opened"), "d": ("202601", None, None, "withdrawn"),
                     "e": ("202602", None, None, "pending")}


def test_regions_gain_and_lose_sites(spark):
    rows = [(JANUARY, "101", "x", "1", "AC"), (JANUARY, "101", "x", "1", "AC"), (JANUARY, "102", "y", "2", "DC"),
            (FEBRUARY, "101", "X", "1", "DC"), (FEBRUARY, "101", None, "", "AC")]
    sites = spark.createDataFrame(rows, "file_name string, sa4_code string, station_name string, station_address string, charger_type string") \
        .withColumn("is_upcoming", F.lit(False))
    files = spark.createDataFrame([(f,) for f in (JANUARY, FEBRUARY, "north_202604.csv", "south_202604.csv")], "file_name string")
    study = spark.createDataFrame([("101",), ("102",)], "sa4_code string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in changes.region_site_changes(sites, files, study).collect()}
    assert found == {("202602", "101"): (1, 1, 1, 0), ("202602", "102"): (0, 1, 0, 1),
                     ("202604", "101"): (0, 2, 0, 1), ("202604", "102"): (0, 0, 0, 0)}


def test_a_landing_batch_split_over_runs_keeps_every_line(spark, tmp_path):
    lines = [dict(line_number=n, Number_of_plugs="2" if n < 9 else "50", Latitude="-33.5", Longitude="150.5", file_name=JANUARY)
             for n in range(2, 10)]
    parts = [site_lines(spark, lines[:3]), site_lines(spark, lines[3:6]), site_lines(spark, lines[6:])]
    study = regions(spark, [("101", "1RNSW", [box(150.0, -34.0, 151.0, -33.0)])])
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, upto in enumerate((1, 3)):
        for n in range(0 if i == 0 else 1, upto):
            parts[n].coalesce(1).write.parquet(os.path.join(landing, f"part{n}"))
        history = ingest.incremental_site_ingest(spark, landing + "/*", state + "/history", max_files=1)
        files = current.upsert_current_sites(spark, landing + "/*", state + "/current", max_files=1)
        counts = current.streaming_region_counts(spark, landing + "/*", study, state + "/counts", max_files=1)
    expected = cleaning.clean_site_lines(site_lines(spark, lines)).select(*cleaning.SILVER_COLUMNS)
    assert history.count() == 8 and history.exceptAll(expected).count() == 0
    assert [(r["file_name"], r["line_count"]) for r in files.collect()] == [(JANUARY, 8)]
    assert [tuple(r) for r in counts.collect()] == [("101", 8, 0, 0)]


def test_unusable_coordinates_are_listed_with_their_fault(spark):
    rows = [dict(Latitude=a, Longitude=b) for a, b in [("-33", "151"), (" ", "151"), ("NaN", "181"), ("151", "-33"), ("1e999", "1e99")]]
    found = {r["line_number"]: (r["latitude_problem"], r["longitude_problem"], r["Latitude"])
             for r in snapshot.quarantined_sites(site_lines(spark, rows)).collect()}
    assert found == {3: ("missing", None, " "), 4: ("not_a_number", "out_of_range", "NaN"), 5: ("out_of_range", None, "151"),
                     6: ("not_a_number", "out_of_range", "1e999")}


def test_copies_that_swap_a_null_disagree(spark):
    rows = [dict(line_number=2, Operator="X"), dict(line_number=2, Number_of_plugs="X"), dict(line_number=3), dict(line_number=3)]
    assert snapshot.landing_duplicates(site_lines(spark, rows)).first()["conflicting_lines"] == 1


def test_positions_have_no_gaps_over_many_partitions(spark, tmp_path):
    rows = spark.range(0, 300_000, 1, 16).select(F.lit("g").alias("group"), F.hash("id").alias("key"), "id", F.lit("x" * 200).alias("wide"))
    ordering.positions(rows, "group", [F.asc("key"), F.asc("id")]).write.parquet(str(tmp_path / "numbered"))
    found = spark.read.parquet(str(tmp_path / "numbered")).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (300_000, 1, 300_000)


def test_region_rates_ignore_a_selection_on_status(spark):
    """Region 102 has one existing site beside the upcoming one selected."""
    sites = fact(spark)
    opened = sites.where("line_number = 3").withColumn("is_upcoming", F.lit(False)).withColumn("line_number", F.lit(5).cast("long"))
    rates = spark.createDataFrame([("101", 100), ("102", 400)], "sa4_code string, resident_population bigint")
    out = measures.ranked_breakdown(measures.fact_cells(sites.unionByName(opened)), rates, selections(spark))
    rows = out.where("scenario = 'up' and breakdown = 'rate_by_region'").collect()
    assert [(r["category"], r["value"], r["rank"]) for r in rows] == [("R2", 25.0, 1)]


def test_strict_assignment_names_what_is_wrong(spark):
    site = spark.createDataFrame([(None, "R", "g", "G", 1.0, "within", None, (150.0, -33.0))],
                                 "sa4_code string, sa4_name string, gcc_code string, gcc_name string, sa4_area_sqkm double, "
                                 "sa4_match_method string, sa4_match_distance_m double, geometry struct<x:double,y:double>")
    with pytest.raises(ValidationError, match="null_region"):
        audits.validate_assignment(site, strict=True)
    assert audits.validate_assignment(site.fillna("101", ["sa4_code"]), strict=True).where("violations > 0").count() == 0
