import math
import random

import pytest
from pyspark.sql import functions as F

from regionlens.functions.geometry import ALBERS
from regionlens.operators import regions as R
from regionlens.operators import spatial as S
from regionlens.operators.nearest import edge_candidates
from tests.helpers import box, regions


def points(spark, xy):
    return spark.createDataFrame([(float(x), float(y)) for x, y in xy], "x double, y double")


def assigned(spark, regs, xy, max_m=10.0):
    out = S.assign_points(points(spark, xy), regs, max_m).collect()
    return {(r["x"], r["y"]): r for r in out}


def test_a_site_on_a_jetty_belongs_to_the_nearest_shore(spark):
    # A bay that is open to the north; jetties reach 3, 9 and 40 metres out from its east shore, a meridian.
    bay = [[{"x": x, "y": y} for x, y in [(152.0, -33.0), (153.0, -33.0), (153.0, -31.5), (152.8, -31.5), (152.8, -32.0), (152.2, -32.0),
                                          (152.2, -31.5), (152.0, -31.5), (152.0, -33.0)]]]
    regs = regions(spark, [("310", "1RNSW", [bay])])
    metre = 1 / 94_790                                   # degrees of longitude here
    jetties = {n: (152.8 - n * metre, -31.7) for n in (3, 9, 40)}
    r = assigned(spark, regs, list(jetties.values()))
    for n in (3, 9):
        assert (r[jetties[n]]["sa4_code"], r[jetties[n]]["sa4_match_method"]) == ("310", "nearest_fallback")
        assert abs(r[jetties[n]]["sa4_match_distance_m"] - n) < 0.1
    assert (r[jetties[40]]["sa4_code"], r[jetties[40]]["status"]) == (None, "beyond_limit")
    assert assigned(spark, regs, [jetties[9]], max_m=5.0)[jetties[9]]["status"] == "beyond_limit"


def test_every_point_of_a_shared_border_is_a_tie(spark):
    regs = regions(spark, [("201", "1RNSW", [box(150.0, -34.0, 151.0, -33.0)]), ("204", "1GSYD", [box(151.0, -34.0, 152.0, -33.0)])])
    border = [(151.0, -34.0 + k / 97) for k in range(1, 97)]
    r = assigned(spark, regs, border)
    assert {r[p]["status"] for p in border} == {"nearest_tie"}


def test_holes_islands_edges_and_ties(spark):
    outer = box(150.0, -34.0, 151.0, -33.0)[0]
    hole = [{"x": 150.4, "y": -33.6}, {"x": 150.4, "y": -33.4}, {"x": 150.6, "y": -33.4},
            {"x": 150.6, "y": -33.6}, {"x": 150.4, "y": -33.6}]
    regs = regions(spark, [
        ("201", "1RNSW", [[outer, hole]]),
        ("202", "1RNSW", [box(150.4, -33.6, 150.6, -33.4)]),                        # island in the hole
        ("203", "1GSYD", [box(152.0, -34.0, 153.0, -33.0), box(154.0, -34.0, 154.5, -33.5)]),  # two parts
        ("204", "1GSYD", [box(151.0, -34.0, 152.0, -33.0)]),                        # shares x=151/152 borders
    ])
    pts = [(150.5, -33.5), (150.2, -33.5), (154.2, -33.7), (151.0, -33.5), (150.4, -33.5), (160.0, -33.5)]
    r = assigned(spark, regs, pts)
    assert r[(150.5, -33.5)]["sa4_code"] == "202"
    assert r[(150.2, -33.5)]["sa4_code"] == "201"
    assert r[(154.2, -33.7)]["sa4_code"] == "203"
    # On the 201/204 shared border: inside neither, nearest tie at 0 m.
    assert r[(151.0, -33.5)]["sa4_code"] is None and r[(151.0, -33.5)]["status"] == "nearest_tie"
    # On the hole edge: inside neither 201 (on its hole) nor 202 (on its edge).
    assert r[(150.4, -33.5)]["status"] == "nearest_tie"
    assert r[(160.0, -33.5)]["status"] == "beyond_limit"
    inc = S.containment(points(spark, [(150.4, -33.5)]), regs).filter("inclusive").collect()
    assert {x["sa4_code"] for x in inc} == {"201", "202"} and all(x["on_boundary"] for x in inc)


def _inside(px, py, ring):
    c = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


@pytest.mark.parametrize("cell,band", [(0.25, 0.05), (1.0, 0.5), (0.05, 0.01)])
def test_grid_join_equals_brute_force(spark, cell, band):
    rnd = random.Random(7)
    polys = []
    for k in range(6):
        cx, cy = 150 + rnd.random() * 2, -34 + rnd.random() * 2
        n = rnd.randint(5, 12)
        angles = sorted(rnd.random() * 2 * math.pi for _ in range(n))
        ring = [(cx + math.cos(a) * (0.2 + rnd.random() * 0.5), cy + math.sin(a) * (0.2 + rnd.random() * 0.5))
                for a in angles]
        ring.append(ring[0])
        polys.append((f"{300 + k}", ring))
    regs = regions(spark, [(c, "1RNSW", [[[{"x": x, "y": y} for x, y in ring]]]) for c, ring in polys])
    pts = [(150 + rnd.random() * 3, -34.5 + rnd.random() * 3) for _ in range(400)]
    got = S.containment(points(spark, pts), regs, cell=cell, band=band).filter("within").collect()
    got = {(r["x"], r["y"], r["sa4_code"]) for r in got}
    want = {(x, y, c) for x, y in pts for c, ring in polys if _inside(x, y, ring)}
    assert got == want


def _segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def test_nearest_region_at_any_distance_equals_a_full_search(spark):
    rnd = random.Random(12)
    stars = {str(340 + i): _star(rnd, 143 + 2 * (i % 5), -36 + 2 * (i // 5), 0.7, 60) for i in range(15)}
    regs = regions(spark, [(c, "1RNSW", [[[{"x": x, "y": y} for x, y in ring]]]) for c, ring in stars.items()])
    pts = [(140 + 14 * rnd.random(), -38 + 10 * rnd.random()) for _ in range(60)] + [(115.0, -20.0), (0.0, 0.0), (-170.0, 60.0)]
    out = {(r["x"], r["y"]): r for r in S.nearest_unbounded(points(spark, pts), regs).collect()}
    edges = [(c, ALBERS.project(*a), ALBERS.project(*b)) for c, ring in stars.items() for a, b in zip(ring, ring[1:])]
    for x, y in pts:
        p = ALBERS.project(x, y)
        best = {}
        for c, a, b in edges:
            best[c] = min(best.get(c, float("inf")), _segment(p, a, b))
        assert out[(x, y)]["sa4_code"] == min(best, key=lambda c: (best[c], c))
        assert math.isclose(out[(x, y)]["distance_m"], min(best.values()), rel_tol=1e-9)

    # A point far from everything still meets a small part of the edges.
    far = spark.createDataFrame([ALBERS.project(115.0, -20.0)], "X double, Y double")
    assert 0 < edge_candidates(far, S.projected_edges(regs)).count() < len(edges) / 5


def test_edges_that_cross_are_found_in_long_and_dense_rings(spark):
    rnd = random.Random(13)
    fine = [(150 + math.cos(k * math.pi / 2000), -33 + math.sin(k * math.pi / 2000)) for k in range(4000)]
    crossed = fine[:2000] + [(150.0, -32.5), (150.01, -31.5)] + fine[2000:]     # a spike that leaves the circle near its top
    rings = {"351": fine, "352": crossed, "353": _star(rnd, 150, -33, 2, 9)[:-1]}
    regs = regions(spark, [(c, "1RNSW", [[[{"x": x, "y": y} for x, y in [*ring, ring[0]]]]]) for c, ring in rings.items()])
    assert {r["sa4_code"] for r in R.crossing_edges(regs).collect()} == {"352"}
    nan = regions(spark, [("354", "1RNSW", [[[{"x": float(x), "y": -1.0} for x in ("nan", "inf", "1", "nan")]]])])
    assert {r["check"]: r["violations"] for r in R.validate_regions(nan).collect()}["invalid_geometry"] == 1


def test_validate_regions_flags_bad_geometry(spark):
    bow = [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 1.0},
            {"x": 0.0, "y": 0.0}]]
    open_ring = [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 1.0}]]
    regs = regions(spark, [("101", "1RNSW", [box(0, 0, 1, 1)]), ("102", "1RNSW", [bow]),
                           ("103", "1RNSW", [open_ring])])
    v = {r["check"]: r["violations"] for r in R.validate_regions(regs).collect()}
    assert v["invalid_geometry"] == 2 and v["duplicate_code"] == 0 and v["no_rows"] == 0


def test_no_step_of_an_assignment_pairs_all_rows(spark):
    triangle = [[{"x": x, "y": y} for x, y in [(147.0, -30.0), (148.5, -30.2), (147.4, -29.1), (147.0, -30.0)]]]
    df = S.assign_points(points(spark, [(147.3, -29.7), (140.0, -20.0)]), regions(spark, [("320", "1RNSW", [triangle])]))
    assert {r["status"] for r in df.collect()} == {"within", "beyond_limit"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _star(rnd, cx, cy, size, corners):
    angles = sorted(rnd.random() * 2 * math.pi for _ in range(corners))
    ring = [(cx + math.cos(a) * size * (0.4 + rnd.random()), cy + math.sin(a) * size * (0.4 + rnd.random())) for a in angles]
    return [*ring, ring[0]]


def test_only_points_in_border_tiles_meet_edges(spark):
    rnd = random.Random(11)
    outer = [(150.0, -34.0), (153.0, -34.2), (152.9, -31.0), (150.1, -31.1), (150.0, -34.0)]
    hole = _star(rnd, 151.5, -32.5, 0.4, 40)
    regs = regions(spark, [("330", "1RNSW", [[[{"x": x, "y": y} for x, y in ring] for ring in (outer, hole)]])])
    pts = [(149.8 + 3.4 * rnd.random(), -34.3 + 3.4 * rnd.random()) for _ in range(3000)]
    found = {(r["x"], r["y"]): r["inside"] for r in S.tile_candidates(points(spark, pts), regs).collect() if r["sa4_code"]}
    for x, y in pts:
        within = _inside(x, y, outer) and not _inside(x, y, hole)
        if (x, y) in found and found[x, y]:
            assert within                                # and no edge was looked at
        if within:
            assert (x, y) in found
    assert sum(not inside for inside in found.values()) < 0.15 * len(found)


def test_validate_regions_counts_repeated_and_null_keys(spark):
    codes = ["101", "101", "101", None, None, "102"]
    regs = regions(spark, [(c, "1RNSW", [box(0, 0, 1, 1)]) for c in codes])
    regs = regs.withColumn("sa4_name", F.when(F.col("sa4_code") == "102", "Region 101").otherwise(F.col("sa4_name")))
    v = {r["check"]: r["violations"] for r in R.validate_regions(regs).collect()}
    names = [r["sa4_name"] for r in regs.collect()]
    assert v["duplicate_code"] == len(codes) - len(set(codes)) == 3
    assert v["duplicate_name"] == len(names) - len(set(names)) == 4
