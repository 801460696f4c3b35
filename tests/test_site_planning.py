"""Capacity, hubs, reach, suggested positions and the effect of new boundaries, against plain searches."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from regionlens.functions.geometry import ALBERS
from regionlens.operators import reach
from regionlens.operators.capacity import region_capacity
from regionlens.operators.repair import suggest_coordinates
from regionlens.operators.spatial import assign_sites, containment
from tests.helpers import box, regions

SITE = ("file_name string, line_number long, sa4_code string, is_upcoming boolean, charger_type string, charger_rating_raw string, "
        "charger_power_kw double, number_of_plugs long, operator_standardised string, longitude double, latitude double")


def sites(spark, rows):
    """Sites from dicts; missing fields make an existing AC site in region 101."""
    usual = {"file_name": "f", "sa4_code": "101", "is_upcoming": False, "charger_type": "AC", "longitude": 150.0, "latitude": -33.0}
    names = [c.split()[0] for c in SITE.split(", ")]
    return spark.createDataFrame([tuple({"line_number": n, **usual, **r}.get(c) for c in names) for n, r in enumerate(rows, 2)], SITE)


def population(spark, people):
    return spark.createDataFrame(list(people.items()), "sa4_code string, resident_population long")


def test_capacity_reads_charger_groups_before_single_powers(spark):
    cases = [("2x350kW & 2x175kW", None, 4, 1050), ("1 X 22.5 kw", None, None, 22.5), ("50", 50.0, 2, 100), ("2x50kW CCS2", None, 2, None),
             ("1.5x50kW", 50.0, 3, 150), ("2x3x50kW", None, 9, None), (None, 7.0, None, None), ("kW", None, 2, None)]
    rows = [{"sa4_code": str(n), "charger_rating_raw": text, "charger_power_kw": kw, "number_of_plugs": plugs}
            for n, (text, kw, plugs, _) in enumerate(cases)]
    rows += [{"sa4_code": "0", "charger_rating_raw": "3x100kW", "charger_type": "DC"}, {"sa4_code": "0", "is_upcoming": True}, {"sa4_code": None}]
    got = {r.sa4_code: r for r in region_capacity(sites(spark, rows), population(spark, {str(n): 5000 for n in range(9)})).collect()}
    assert (got["0"].capacity_kw, got["0"].dc_capacity_kw, got["0"].known_sites, got["0"].capacity_per_10000_residents) == (1350, 300, 2, 2700)
    for n, (_, _, _, kw) in list(enumerate(cases))[1:]:
        r = got[str(n)]
        assert (r.capacity_kw, r.known_sites, r.unknown_sites) == (kw or 0, int(kw is not None), int(kw is None))
    assert tuple(got["8"])[1:] == (0, 0, 0, 0, 0)


def test_gaps_and_plan_equal_plain_search(spark):
    # Two regions side by side, one inside a hole of the first, and one too small for any grid point.
    hole = [{"x": x, "y": y} for x, y in [(150.2, -33.2), (150.2, -33.4), (150.4, -33.4), (150.4, -33.2), (150.2, -33.2)]]
    regs = regions(spark, [("101", "1RNSW", [box(150, -33.6, 150.7, -33) + [hole]]), ("102", "1RNSW", [box(150.7, -33.6, 151.1, -33)]),
                           ("103", "1RNSW", [box(150.2, -33.4, 150.4, -33.2)]), ("104", "1RNSW", [box(150.001, -32.9, 150.002, -32.89)])])
    people = {"101": 60_000, "102": 9_000, "103": 20_000, "104": 10}
    stations = [(150.05, -33.05), (151.0, -33.5)]
    table = sites(spark, [{"charger_type": "DC", "longitude": x, "latitude": y} for x, y in stations] + [{"longitude": 150.6, "latitude": -33.3}])

    def home(x, y):
        if not -33.6 < y < -33 or not 150 < x < 151.1:
            return None
        return "102" if x > 150.7 else "103" if 150.2 < x < 150.4 and -33.4 < y < -33.2 else "101"
    every = [((2 * i + 1) / 32, (2 * j + 1) / 32) for i in range(2399, 2420) for j in range(-540, -525)]
    places = {p: home(*p) for p in every if home(*p)}
    at = {p: ALBERS.project(*p) for p in [*places, *stations]}
    far = {p: min(math.dist(at[p], at[s]) for s in stations) for p in places}
    grid = reach.grid_distances(table, regs).checkpoint()
    assert {(r.x, r.y): r.sa4_code for r in grid.collect()} == places
    for r in reach.coverage_gaps(grid, population(spark, people)).collect():
        own = [far[p] for p in places if places[p] == r.sa4_code]
        gaps = sum(d > 20_000 for d in own)
        assert (r.grid_points, r.gap_points) == (len(own), gaps)
        if own:
            assert r.gap_residents == pytest.approx(people[r.sa4_code] * gaps / len(own)) and r.max_distance_m == pytest.approx(max(own))
        else:
            assert (r.gap_share, r.gap_residents, r.max_distance_m) == (None, None, None)

    size = {c: people[c] // max(1, sum(v == c for v in places.values())) for c in people}
    left = {p: size[places[p]] for p in places if far[p] > 20_000}
    want = []
    while left and len(want) < 10:
        gain = {p: sum(n for q, n in left.items() if math.dist(at[p], at[q]) <= 20_000) for p in places}
        best = min(places, key=lambda p: (-gain[p], p[1], p[0]))
        left = {q: n for q, n in left.items() if math.dist(at[best], at[q]) > 20_000}
        want.append((len(want) + 1, *best, places[best], gain[best], sum(left.values())))
    assert len(want) > 1
    assert list(map(tuple, reach.plan_dc_sites(spark, grid, population(spark, people)).collect())) == want

    nothing = reach.grid_distances(table.limit(0), regs)
    assert all(r.gap_points == r.grid_points and r.max_distance_m is None for r in reach.coverage_gaps(nothing, population(spark, people)).collect())


def test_only_an_unmistakable_position_is_suggested(spark):
    regs = regions(spark, [("101", "1RNSW", [box(150, -34, 151, -33)]), ("102", "1RNSW", [box(30, 40, 31, 41)]), ("103", "1RNSW", [box(40, 30, 41, 31)])])
    rows = [(2, -33.5, 150.5), (3, 150.5, -33.5), (4, 33.5, 150.5), (5, -150.5, 33.5), (6, None, 150.5), (7, 0.0, 0.0), (8, -40.5, 30.5), (9, -33.5, 10.0)]
    table = spark.createDataFrame([("f", *r) for r in rows], "file_name string, line_number long, latitude double, longitude double") \
        .withColumn("coordinate_invalid", F.coalesce(F.abs("latitude") > 90, F.lit(True)))
    got = {r.line_number: tuple(r)[4:] for r in suggest_coordinates(table, assign_sites(table, regs), regs).collect()}
    # Line 8 could mean a place in 102 or in 103.
    assert got == {n: (-33.5, 150.5, "101") for n in (3, 4, 5)}
