"""Distributed point-in-polygon assignment and nearest-region search.

Spark has no spatial join, so both are expressed as equi-joins on grid keys
followed by exact tests:

* Containment: regions are cut into square tiles that lie wholly inside a
  region or on its border. A point takes its tile's region if the tile is
  inside; only points in border tiles meet edges, those of the tile's region
  in the point's latitude band. The crossing-number parity of the ray towards
  +x decides inside/outside per ring; edges touching the point mark it as on
  the boundary. Only edges that straddle the point's latitude can be crossed,
  and all of them lie in its band.
* Distance: points and edges are projected to metres (EPSG:9473). Within a
  limit, they are joined on metre bands around the point. Without one, each
  point descends through nested boxes of edges and keeps only those that can
  still hold the nearest edge, so that a far point meets few edges too.

The build sides (cells and edges) come from the fixed boundary table and are
broadcast after a row-count check; the site side is never shuffled to meet
them. Work happens on distinct coordinates and is joined back to the sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.geometry import ALBERS, on_segment, point_wkt, ray_crosses, segment_distance
from .cleaning import _WS_CHARS_SQL
from .nearest import edge_candidates
from .regions import banded, checked_broadcast, edges, in_cells

PT = ["x", "y"]
REGION_ATTRS = ["sa4_code", "sa4_name", "gcc_code", "gcc_name", "sa4_area_sqkm"]


def site_points(sites: DataFrame) -> DataFrame:
    """Distinct (x = longitude, y = latitude) of sites with a valid coordinate."""
    valid = sites.filter(~F.col("coordinate_invalid"))
    return valid.select(F.col("longitude").alias("x"), F.col("latitude").alias("y")).distinct()


def region_tiles(regions: DataFrame, cell: float = config.CELL_DEGREES) -> DataFrame:
    """Tiles (cx, cy) of each region: wholly `inside` it, or on its border.

    An edge passes through every border tile. In a row of the others, the edges
    that cross the middle of the row bound the inside stretches in pairs.
    """
    cells = in_cells(edges(regions), cell).select("sa4_code", "part", "cx", "cy", "x1", "y1", "x2", "y2")
    border = cells.select("sa4_code", "cx", "cy").distinct()
    middle = (F.col("cy") + 0.5) * cell
    x = F.col("x1") + (middle - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    crossings = cells.where((F.col("y1") > middle) != (F.col("y2") > middle)).where(F.floor(x / cell) == F.col("cx")) \
        .groupBy("sa4_code", "part", "cy").agg(F.sort_array(F.collect_list(x)).alias("x"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("x") - 2, F.lit(2)),
                        lambda i: F.struct(F.floor(F.get("x", i) / cell).alias("a"), F.floor(F.get("x", i + 1) / cell).alias("b")))
    inner = crossings.where(F.size("x") >= 2).select("sa4_code", "cy", F.explode(pairs).alias("p")).where("p.b > p.a + 1") \
        .select("sa4_code", F.explode(F.sequence(F.col("p.a") + 1, F.col("p.b") - 1)).alias("cx"), "cy").distinct()
    marked = border.withColumn("inside", F.lit(False)).unionByName(inner.withColumn("inside", F.lit(True)))
    return marked.groupBy("sa4_code", "cx", "cy").agg(F.min("inside").alias("inside"))


def tile_candidates(points: DataFrame, regions: DataFrame, cell: float = config.CELL_DEGREES) -> DataFrame:
    """(point, region) wherever the point's tile is `inside` the region or on its border.

    A point without any such region has one row with a null region.
    """
    tiles = checked_broadcast(region_tiles(regions, cell))
    return points.select(*PT, F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy")) \
        .join(tiles, ["cx", "cy"], "left").select(*PT, "sa4_code", F.coalesce("inside", F.lit(False)).alias("inside"))


def containment(points: DataFrame, regions: DataFrame, cell: float = config.CELL_DEGREES,
                band: float = config.BAND_DEGREES) -> DataFrame:
    """Per (point, candidate region): strict `within`, boundary-inclusive
    `inclusive` and `on_boundary` flags. Points without a candidate have one
    row with a null region and no flag set.

    Strict: inside the outer ring of a part (not on it) and neither inside
    nor on any hole of that part. Inclusive: inside or on an outer ring and
    not strictly inside a hole.
    """
    found = tile_candidates(points, regions, cell).withColumn("band", F.when(~F.col("inside"), F.floor(F.col("y") / band)))
    return ray_flags(found, checked_broadcast(banded_edges(regions, band)))


def banded_edges(regions: DataFrame, band: float = config.BAND_DEGREES) -> DataFrame:
    """Edges of the regions, copied into every latitude band that they touch."""
    return banded(edges(regions), band).select("sa4_code", "part", "ring", "band", "x1", "y1", "x2", "y2")


def ray_flags(found: DataFrame, e: DataFrame, by: tuple[str, ...] = (*PT, "sa4_code")) -> DataFrame:
    """The flags of `containment` for each row of `found`, which `by` names.

    `found` holds points with a candidate region, the point's `band` and whether
    its tile is `inside` the region. `e` holds the `banded_edges`.
    """
    # All grouping below starts with the same columns, so points that are spread
    # by (x, y) are not moved again.
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    px, py = F.col("x"), F.col("y")
    hits = found.join(e, ["sa4_code", "band"], "left").groupBy(*by, "inside", "part", "ring").agg(
        F.sum(ray_crosses(x1, y1, x2, y2, px, py).cast("int")).alias("crossings"),
        F.max(on_segment(x1, y1, x2, y2, px, py)).alias("on_edge"),
    )
    odd = (F.col("crossings") % 2) == 1
    outer = F.col("ring") == 0
    per_part = hits.groupBy(*by, "inside", "part").agg(
        F.max(outer & odd & ~F.col("on_edge")).alias("outer_in"),
        F.max(outer & F.col("on_edge")).alias("outer_on"),
        F.max(~outer & (odd | F.col("on_edge"))).alias("hole_hit"),
        F.max(~outer & odd & ~F.col("on_edge")).alias("hole_in"),
        F.max(F.col("on_edge")).alias("on_any"),
    )

    def flag(found):
        return F.coalesce(F.max(found), F.lit(False))
    return per_part.groupBy(*by).agg(
        flag(F.col("inside") | (F.col("outer_in") & ~F.col("hole_hit"))).alias("within"),
        flag(F.col("inside") | ((F.col("outer_in") | F.col("outer_on")) & ~F.col("hole_in"))).alias("inclusive"),
        flag(F.col("on_any")).alias("on_boundary"),
    )


def projected_edges(regions: DataFrame) -> DataFrame:
    """Region edges with end points in EPSG:9473 metres.

    The end points are put in one order first: neighbours walk a shared border
    in opposite directions, and must get the same distance to the last bit.
    """
    first, second = (F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x1", "y1"), ("x2", "y2")))
    e = edges(regions).withColumn("a", F.least(first, second)).withColumn("b", F.greatest(first, second))
    X1, Y1 = ALBERS.columns(F.col("a.x"), F.col("a.y"))
    X2, Y2 = ALBERS.columns(F.col("b.x"), F.col("b.y"))
    return e.select("sa4_code", X1.alias("X1"), Y1.alias("Y1"), X2.alias("X2"), Y2.alias("Y2"))


def _project_points(points: DataFrame) -> DataFrame:
    X, Y = ALBERS.columns(F.col("x"), F.col("y"))
    return points.select(*PT, X.alias("PX"), Y.alias("PY"))


def _region_distances(ppts: DataFrame, pedges: DataFrame, radius: float) -> DataFrame:
    """Min distance per (point, region) over edges within `radius` metres,
    found through metre bands of height max(radius, BAND_METRES), so a point
    meets at most three bands and an edge is copied into few of them."""
    h = max(radius, config.BAND_METRES)
    e = checked_broadcast(banded(pedges, h, "Y1", "Y2"))
    q = ppts.withColumn("band", F.explode(F.sequence(
        F.floor((F.col("PY") - radius) / h), F.floor((F.col("PY") + radius) / h))))
    j = q.join(e, "band").filter(
        (F.least("X1", "X2") <= F.col("PX") + radius) & (F.greatest("X1", "X2") >= F.col("PX") - radius)
        & (F.least("Y1", "Y2") <= F.col("PY") + radius) & (F.greatest("Y1", "Y2") >= F.col("PY") - radius)
    )
    d = segment_distance(F.col("X1"), F.col("Y1"), F.col("X2"), F.col("Y2"), F.col("PX"), F.col("PY"))
    return j.groupBy(*PT, "sa4_code").agg(F.min(d).alias("distance_m"))


def _nearest_of(dist: DataFrame) -> DataFrame:
    """Per point: nearest region (smallest code on ties), distance, tie count."""
    near = F.array_sort(F.collect_list(F.struct("distance_m", "sa4_code")))        # one entry for each region at most
    best = F.col("near")[0]
    return dist.groupBy(*PT).agg(near.alias("near")).select(
        *PT, best["sa4_code"].alias("sa4_code"), best["distance_m"].alias("distance_m"),
        F.size(F.filter("near", lambda n: n["distance_m"] == best["distance_m"])).alias("tie_count"))


def nearest_within(points: DataFrame, regions: DataFrame,
                   max_m: float = config.FALLBACK_MAX_METRES) -> DataFrame:
    """Nearest region per point among regions at most `max_m` metres away
    (inclusive); points with none are absent."""
    dist = _region_distances(_project_points(points), projected_edges(regions), max_m)
    return _nearest_of(dist.filter(F.col("distance_m") <= max_m))


def nearest_unbounded(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Nearest region and distance for every point, however far."""
    ppts = _project_points(points).checkpoint()
    near = edge_candidates(ppts.select(F.col("PX").alias("X"), F.col("PY").alias("Y")).distinct(), projected_edges(regions).checkpoint())
    d = segment_distance(*(F.col(c) for c in ("X1", "Y1", "X2", "Y2", "X", "Y")))
    dist = near.groupBy(F.col("X").alias("PX"), F.col("Y").alias("PY"), "sa4_code").agg(F.min(d).alias("distance_m"))
    return _nearest_of(ppts.join(dist, ["PX", "PY"]).select(*PT, "sa4_code", "distance_m"))


def assign_points(points: DataFrame, regions: DataFrame,
                  max_m: float = config.FALLBACK_MAX_METRES) -> DataFrame:
    """Per distinct point: the assigned region code, method, distance and a
    status ('within', 'nearest_fallback', 'multiple_containing',
    'nearest_tie', 'beyond_limit')."""
    within = F.when(F.col("within"), F.col("sa4_code"))
    status = containment(points, regions).groupBy(*PT).agg(
        F.count(within).alias("n_within"), F.min(within).alias("within_code")).checkpoint()
    outside = status.filter(F.col("n_within") == 0).select(*PT)
    near = nearest_within(outside, regions, max_m).select(
        *PT, F.col("sa4_code").alias("near_code"), F.col("distance_m").alias("near_m"), "tie_count")
    s = status.join(near, PT, "left")
    n = F.col("n_within")
    st = (F.when(n == 1, F.lit(config.METHOD_WITHIN))
          .when(n > 1, F.lit("multiple_containing"))
          .when(F.col("tie_count") == 1, F.lit(config.METHOD_FALLBACK))
          .when(F.col("tie_count") > 1, F.lit("nearest_tie"))
          .otherwise(F.lit("beyond_limit")))
    s = s.withColumn("status", st)
    method = F.when(F.col("status").isin(config.METHOD_WITHIN, config.METHOD_FALLBACK), F.col("status"))
    return s.select(
        *PT,
        F.when(n == 1, F.col("within_code"))
        .when(F.col("status") == config.METHOD_FALLBACK, F.col("near_code")).alias("sa4_code"),
        method.alias("sa4_match_method"),
        F.when(F.col("status") == config.METHOD_FALLBACK, F.col("near_m")).alias("sa4_match_distance_m"),
        "status",
    )


def assign_sites(sites: DataFrame, regions: DataFrame,
                 max_m: float = config.FALLBACK_MAX_METRES) -> DataFrame:
    """Sites with a valid coordinate plus point geometry and region fields.

    Rows with invalid coordinates are left out; see `snapshot.quarantined_sites`.
    """
    valid = sites.filter(~F.col("coordinate_invalid"))
    pts = site_points(sites)
    assigned = assign_points(pts, regions, max_m)
    attrs = checked_broadcast(regions.select(
        "sa4_code", "sa4_name", "gcc_code", "gcc_name", F.col("area_sqkm").alias("sa4_area_sqkm")))
    assigned = assigned.join(attrs, "sa4_code", "left")
    out = valid.join(
        assigned.withColumnRenamed("x", "longitude").withColumnRenamed("y", "latitude"),
        ["longitude", "latitude"], "left")
    return out.withColumn("geometry", F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")))


def points_table(sites: DataFrame) -> DataFrame:
    """Point geometry, WKT and SRID for each site with a valid coordinate."""
    valid = sites.filter(~F.col("coordinate_invalid"))
    return valid.select(
        "file_name", "line_number",
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")).alias("point"),
        point_wkt(F.col("longitude"), F.col("latitude")).alias("wkt"),
        F.lit(config.POINT_SRID).alias("srid"),
    )


def _albers_sql(lon: str, lat: str) -> tuple[str, str]:
    """Projected (x, y) of the Albers projection as DuckDB expressions."""
    a = ALBERS
    s = f"sin(radians({lat}))"
    q = (f"({1 - a.e2!r} * ({s} / (1 - {a.e2!r} * {s} * {s}) "
         f"- {1 / (2 * a.e)!r} * ln((1 - {a.e!r} * {s}) / (1 + {a.e!r} * {s}))))")
    rho = f"({a.a!r} * sqrt({a.c!r} - {a.n!r} * {q}) / {a.n!r})"
    theta = f"({a.n!r} * radians({lon} - {a.lon0!r}))"
    return f"({rho} * sin({theta}))", f"({a.rho0!r} - {rho} * cos({theta}))"


_X1, _Y1 = _albers_sql("x1", "y1")
_X2, _Y2 = _albers_sql("x2", "y2")
_PX, _PY = _albers_sql("x", "y")

# Expected-result SQL (DuckDB dialect) for region assignment: current sites
# with a valid coordinate, strict containment by ray crossing parity, and the
# 10-metre nearest-region fallback in projected metres. Brute force: every
# point is tested against every edge.
ASSIGN_REGIONS_SQL = f"""
WITH files AS (
  SELECT file_name, max(retrieved_at) AS retrieved_at,
         regexp_replace(file_name, '_[0-9]{{6}}\\.csv$', '') AS feed
  FROM site_records GROUP BY file_name
), cur AS (
  SELECT file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY retrieved_at DESC, file_name DESC) AS rn FROM files)
  WHERE rn = 1
), lines AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.file_name, r.line_number ORDER BY r.batch_id) AS k
                 FROM site_records r JOIN cur USING (file_name)) WHERE k = 1
), parsed AS (
  SELECT file_name, line_number,
         CASE WHEN regexp_full_match(trim(Latitude, {_WS_CHARS_SQL}),
                                     '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(Latitude, {_WS_CHARS_SQL}) AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(Longitude, {_WS_CHARS_SQL}),
                                     '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(Longitude, {_WS_CHARS_SQL}) AS DOUBLE) END AS longitude
  FROM lines
), sites AS (
  SELECT * FROM parsed
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), regions AS (
  SELECT SA4_CODE26 AS code, SA4_NAME26 AS name, GCC_CODE26 AS gcc_code, GCC_NAME26 AS gcc_name,
         AREASQKM26 AS area, geometry
  FROM boundaries WHERE STE_CODE26 = '1' AND geometry IS NOT NULL AND len(geometry) > 0
), parts AS (
  SELECT code, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS p FROM regions
), rings AS (
  SELECT code, p, unnest(part) AS ring, generate_subscripts(part, 1) AS r FROM parts
), idx AS (
  SELECT code, p, r, ring, generate_series(1, len(ring) - 1) AS i FROM rings
), edges AS (
  SELECT code, p, r, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM (SELECT code, p, r, ring, unnest(i) AS i FROM idx)
), pts AS (
  SELECT DISTINCT longitude AS x, latitude AS y FROM sites
), hits AS (
  SELECT x, y, code, p, r,
         sum(CASE WHEN (y1 > y) <> (y2 > y)
                   AND ((y2 > y1 AND (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) > 0)
                     OR (NOT (y2 > y1) AND (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) < 0))
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) = 0
                 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
  FROM pts, edges GROUP BY x, y, code, p, r
), per_part AS (
  SELECT x, y, code, p,
         bool_or(r = 1 AND crossings % 2 = 1 AND NOT on_edge) AS outer_in,
         bool_or(r > 1 AND (crossings % 2 = 1 OR on_edge)) AS hole_hit
  FROM hits GROUP BY x, y, code, p
), within AS (
  SELECT x, y, count(DISTINCT code) AS n, min(code) AS code
  FROM per_part WHERE outer_in AND NOT hole_hit GROUP BY x, y
), outside AS (
  SELECT p.x, p.y FROM pts p LEFT JOIN within w USING (x, y) WHERE w.n IS NULL
), proj AS (
  SELECT x, y, {_PX} AS px, {_PY} AS py FROM outside
), pedges AS (
  SELECT code, {_X1} AS ex1, {_Y1} AS ey1, {_X2} AS ex2, {_Y2} AS ey2 FROM edges
), seg AS (
  SELECT x, y, code, px, py, ex1, ey1, ex2 - ex1 AS dx, ey2 - ey1 AS dy FROM proj, pedges
), dist AS (
  SELECT x, y, code, min(sqrt(power(px - (ex1 + t * dx), 2) + power(py - (ey1 + t * dy), 2))) AS d
  FROM (SELECT *, CASE WHEN dx * dx + dy * dy = 0 THEN 0.0
                       ELSE greatest(0.0, least(1.0, ((px - ex1) * dx + (py - ey1) * dy) / (dx * dx + dy * dy)))
                  END AS t FROM seg)
  GROUP BY x, y, code
), near AS (
  SELECT x, y, min(d) AS d FROM dist GROUP BY x, y
), fallback AS (
  SELECT n.x, n.y, min(t.code) AS code, n.d, count(*) AS ties
  FROM near n JOIN dist t ON t.x = n.x AND t.y = n.y AND t.d = n.d
  WHERE n.d <= {config.FALLBACK_MAX_METRES!r} GROUP BY n.x, n.y, n.d
), assigned AS (
  SELECT p.x, p.y,
         CASE WHEN w.n = 1 THEN w.code WHEN w.n IS NULL AND f.ties = 1 THEN f.code END AS code,
         CASE WHEN w.n = 1 THEN 'within' WHEN w.n IS NULL AND f.ties = 1 THEN 'nearest_fallback' END AS method,
         CASE WHEN w.n IS NULL AND f.ties = 1 THEN f.d END AS distance
  FROM pts p LEFT JOIN within w USING (x, y) LEFT JOIN fallback f USING (x, y)
)
SELECT s.file_name, s.line_number, s.latitude, s.longitude, {{'x': s.longitude, 'y': s.latitude}} AS geometry,
       a.code AS sa4_code, g.name AS sa4_name, g.gcc_code, g.gcc_name, g.area AS sa4_area_sqkm,
       a.method AS sa4_match_method, a.distance AS sa4_match_distance_m
FROM sites s JOIN assigned a ON a.x = s.longitude AND a.y = s.latitude
LEFT JOIN regions g ON g.code = a.code
"""
