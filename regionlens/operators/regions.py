"""Silver regions: study-state filter, geometry checks and edge tables.

Boundary tables hold one row per region, so they are small and fixed per
edition; edge tables derived from them are the build side of the spatial
joins and are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.geometry import cross
from ..session import use_shared_checkpoints
from ..sources.tables import BOUNDARY_ATTRIBUTES, SchemaError, ValidationError, require_columns

REGION_COLUMNS = [
    "sa4_code", "sa4_name", "gcc_code", "gcc_name", "ste_code", "ste_name",
    "area_sqkm", "geometry", "srid",
]
RENAMES = dict(zip(BOUNDARY_ATTRIBUTES, REGION_COLUMNS[:7]))

# Largest table, as text, that is sent to every executor; a larger one is
# joined by a shuffle on the same keys.
MAX_BROADCAST_BYTES = 128 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """`df`, built once and stored, with a broadcast hint if it is small enough."""
    use_shared_checkpoints(df.sparkSession)
    stored = df.checkpoint()
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(stored) if (size or 0) <= max_bytes else stored


def study_regions(boundaries: DataFrame, state: str = config.STUDY_STATE) -> DataFrame:
    """Rows of the study state with non-empty geometry, renamed."""
    df = boundaries.filter(F.col("STE_CODE26") == F.lit(state))
    df = df.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
    return df.withColumnsRenamed(RENAMES).select(*REGION_COLUMNS)


def build_regions(boundaries: DataFrame, state: str = config.STUDY_STATE,
                  srid: int = config.BOUNDARY_SRID, strict: bool = True) -> DataFrame:
    """Silver regions; fails on missing columns, a wrong CRS, empty filters
    or validation violations (strict)."""
    require_columns(boundaries, [*BOUNDARY_ATTRIBUTES, "geometry", "srid"], "boundaries")
    stats = boundaries.agg(
        F.count_if((F.col("srid") != F.lit(srid)) | F.col("srid").isNull()).alias("bad_srid"),
        F.count_if(F.col("STE_CODE26") == F.lit(state)).alias("in_state"),
        F.count_if((F.col("STE_CODE26") == F.lit(state)) & F.col("geometry").isNotNull()
                   & (F.size("geometry") > 0)).alias("spatial"),
    ).first()
    if stats["bad_srid"]:
        raise SchemaError(f"boundaries must be in SRID {srid}")
    if not stats["in_state"]:
        raise ValidationError(f"no boundary rows for state {state}")
    if not stats["spatial"]:
        raise ValidationError("no study-state region has geometry")
    regions = study_regions(boundaries, state)
    if strict:
        bad = validate_regions(regions, srid).filter(F.col("violations") > 0).collect()
        if bad:
            raise ValidationError(f"region validation failed: {[tuple(r) for r in bad]}")
    return regions


def rings(regions: DataFrame, key: str = "sa4_code") -> DataFrame:
    """One row per ring: key, part, ring (0 = outer) and its vertex list."""
    parts = regions.select(key, F.posexplode("geometry").alias("part", "rings"))
    return parts.select(key, "part", F.posexplode("rings").alias("ring", "vertices"))


def edges(regions: DataFrame, key: str = "sa4_code") -> DataFrame:
    """One row per ring edge: key, part, ring, edge index and end points."""
    r = rings(regions, key).withColumn("n", F.size("vertices"))
    r = r.filter(F.col("n") >= 2)
    pairs = F.arrays_zip(
        F.slice("vertices", 1, F.col("n") - 1).alias("a"),
        F.slice("vertices", 2, F.col("n") - 1).alias("b"),
    )
    e = r.select(key, "part", "ring", "n", F.posexplode(pairs).alias("edge", "ab"))
    return e.select(
        key, "part", "ring", "edge", (F.col("n") - 1).alias("edge_count"),
        F.col("ab.a.x").alias("x1"), F.col("ab.a.y").alias("y1"),
        F.col("ab.b.x").alias("x2"), F.col("ab.b.y").alias("y2"),
    )


def banded(e: DataFrame, band: float, ylo: str = "y1", yhi: str = "y2") -> DataFrame:
    """Copy each edge into every horizontal band of height `band` it touches."""
    lo = F.floor(F.least(ylo, yhi) / band)
    hi = F.floor(F.greatest(ylo, yhi) / band)
    return e.withColumn("band", F.explode(F.sequence(lo, hi)))


def in_cells(e: DataFrame, cell: float) -> DataFrame:
    """Copy each edge into every square cell (cx, cy) of side `cell` that it passes through.

    An edge is followed row by row, so a long slanting edge is copied into the
    cells along it, not into its whole bounding box. Edges that touch a cell
    within rounding count as passing through. Edges with a non-finite end point
    are left out.
    """
    finite = [~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("x1", "y1", "x2", "y2")]
    rows = banded(e.where(finite[0] & finite[1] & finite[2] & finite[3]), cell).withColumnRenamed("band", "cy")
    run, rise = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")

    def x_at(y):
        inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (y - F.col("y1")) / rise))
        return F.col("x1") + inside * run
    level = rise == 0
    ends = [F.when(level, F.col("x1")).otherwise(x_at(F.col("cy") * cell)),
            F.when(level, F.col("x2")).otherwise(x_at((F.col("cy") + 1) * cell))]
    slack = 1e-9
    return rows.withColumn("cx", F.explode(F.sequence(
        F.floor((F.least(*ends) - slack) / cell), F.floor((F.greatest(*ends) + slack) / cell))))


def ring_checks(regions: DataFrame, key: str = "sa4_code") -> DataFrame:
    """Per geometry row: whether any ring is open, short, non-finite or has
    zero area (shoelace sum)."""
    r = rings(regions, key)
    v = F.col("vertices")
    n = F.size(v)
    finite = F.forall(v, lambda p: ~(F.isnan(p.x) | F.isnan(p.y) | (F.abs(p.x) == float("inf"))
                                     | (F.abs(p.y) == float("inf")) | p.x.isNull() | p.y.isNull()))
    closed = (n > 0) & (v[0]["x"] == F.element_at(v, -1)["x"]) & (v[0]["y"] == F.element_at(v, -1)["y"])
    twice_area = F.aggregate(
        F.arrays_zip(F.slice(v, 1, n - 1).alias("a"), F.slice(v, 2, n - 1).alias("b")),
        F.lit(0.0),
        lambda acc, s: acc + s.a.x * s.b.y - s.b.x * s.a.y,
    )
    bad = ~closed | (n < 4) | ~F.coalesce(finite, F.lit(False)) | (twice_area == 0)
    return r.groupBy(key).agg(F.max(bad.cast("int")).alias("bad_ring"))


def crossing_edges(regions: DataFrame, key: str = "sa4_code",
                   cell: float = config.CELL_DEGREES) -> DataFrame:
    """Keys of geometries with two edges that cross or overlap, other than
    adjacent edges meeting at their shared end point.

    Edges are paired only within a cell of the grid (two intersecting edges
    share the cell where they meet), so an edge meets its neighbours, not all
    edges at its latitude, however many a region has.
    """
    e = in_cells(edges(regions, key), cell)
    a = e.select(*[F.col(c).alias("a_" + c) for c in e.columns])
    b = e.select(*[F.col(c).alias("b_" + c) for c in e.columns])
    pairs = a.join(
        b,
        (F.col("a_" + key) == F.col("b_" + key)) & (F.col("a_cx") == F.col("b_cx")) & (F.col("a_cy") == F.col("b_cy"))
        & (F.struct("a_part", "a_ring", "a_edge") < F.struct("b_part", "b_ring", "b_edge"))
        & (F.greatest("a_x1", "a_x2") >= F.least("b_x1", "b_x2"))
        & (F.greatest("b_x1", "b_x2") >= F.least("a_x1", "a_x2")),
    )
    A = [F.col(c) for c in ("a_x1", "a_y1", "a_x2", "a_y2")]
    B = [F.col(c) for c in ("b_x1", "b_y1", "b_x2", "b_y2")]
    o1 = F.signum(cross(*A, B[0], B[1]))
    o2 = F.signum(cross(*A, B[2], B[3]))
    o3 = F.signum(cross(*B, A[0], A[1]))
    o4 = F.signum(cross(*B, A[2], A[3]))

    def within_box(px, py, s):
        return ((px >= F.least(s[0], s[2])) & (px <= F.greatest(s[0], s[2]))
                & (py >= F.least(s[1], s[3])) & (py <= F.greatest(s[1], s[3])))

    touches = (
        ((o1 * o2 < 0) & (o3 * o4 < 0))
        | ((o1 == 0) & within_box(B[0], B[1], A)) | ((o2 == 0) & within_box(B[2], B[3], A))
        | ((o3 == 0) & within_box(A[0], A[1], B)) | ((o4 == 0) & within_box(A[2], A[3], B))
    )
    same_ring = (F.col("a_part") == F.col("b_part")) & (F.col("a_ring") == F.col("b_ring"))
    consecutive = same_ring & (F.col("b_edge") == F.col("a_edge") + 1)
    wrap = same_ring & (F.col("a_edge") == 0) & (F.col("b_edge") == F.col("a_edge_count") - 1)
    # Adjacent edges share one end point; they are faulty only when they fold
    # back onto each other (collinear with opposite directions).
    dxa, dya = A[2] - A[0], A[3] - A[1]
    dxb, dyb = B[2] - B[0], B[3] - B[1]
    folds = (dxa * dyb - dya * dxb == 0) & (dxa * dxb + dya * dyb < 0)
    bad = F.when(consecutive | wrap, folds).otherwise(touches)
    return pairs.filter(bad).select(F.col("a_" + key).alias(key)).distinct()


def invalid_geometry_keys(regions: DataFrame, key: str = "sa4_code",
                          cell: float = config.CELL_DEGREES) -> DataFrame:
    """Keys whose geometry fails the validity rule (rings or crossings)."""
    bad_rings = ring_checks(regions, key).filter(F.col("bad_ring") == 1).select(key)
    return bad_rings.unionByName(crossing_edges(regions, key, cell)).distinct()


def validate_regions(regions: DataFrame, srid: int = config.BOUNDARY_SRID) -> DataFrame:
    """Violation count per Silver region rule, every check present."""
    column_order = 0 if regions.columns == REGION_COLUMNS else 1
    types = {"area_sqkm": "double", "srid": "int", "geometry": "array<array<array<struct<x:double,y:double>>>>"}
    missing = {c: F.lit(None).cast(types.get(c, "string")) for c in REGION_COLUMNS if c not in regions.columns}
    regions = regions.withColumns(missing).select(*REGION_COLUMNS).withColumn("_row", F.monotonically_increasing_id())
    attrs = [c for c in REGION_COLUMNS if c not in ("geometry",)]
    any_null = F.lit(False)
    for c in attrs:
        any_null = any_null | F.col(c).isNull()
    # By row, because codes may be null or repeated.
    shaped = regions.where(F.col("geometry").isNotNull()).select("_row", "geometry")
    invalid = invalid_geometry_keys(shaped, key="_row").withColumn("_invalid", F.lit(True))
    flagged = regions.join(invalid, "_row", "left")
    def extra_copies(c):
        # rows beyond the first per value; a null value counts as one value
        groups = F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))
        return (F.count(F.lit(1)) - groups).alias("duplicate_" + c.split("_")[1])
    row = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("srid").isNull() | (F.col("srid") != srid)).alias("srid"),
        F.count_if(any_null).alias("null_values"),
        F.count_if(F.col("geometry").isNull() | (F.size("geometry") == 0)
                   | F.exists("geometry", lambda p: F.size(p) == 0)).alias("empty_geometry"),
        F.count_if(F.coalesce(F.col("_invalid"), F.lit(False))).alias("invalid_geometry"),
        F.count_if(~(F.col("area_sqkm") > 0)).alias("non_positive_area"),
        extra_copies("sa4_code"),
        extra_copies("sa4_name"),
    )
    checks = [
        ("no_rows", F.when(F.col("rows") == 0, 1).otherwise(0)),
        ("column_order", F.lit(column_order)),
        ("srid", F.col("srid")),
        ("null_values", F.col("null_values")),
        ("empty_geometry", F.col("empty_geometry")),
        ("invalid_geometry", F.col("invalid_geometry")),
        ("duplicate_code", F.col("duplicate_code")),
        ("duplicate_name", F.col("duplicate_name")),
        ("non_positive_area", F.col("non_positive_area")),
    ]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), v.cast("long").alias("violations")) for n, v in checks
    ]))
    return row.select(stacked.alias("c")).select("c.check", "c.violations")


def geometry_profile(boundaries: DataFrame) -> DataFrame:
    """Per state: rows, missing, empty, single/multi-part, holes, invalid."""
    keyed = boundaries.withColumn("_row", F.monotonically_increasing_id())
    nonempty = keyed.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
    invalid = invalid_geometry_keys(nonempty.select("_row", "geometry"), key="_row") \
        .withColumn("_invalid", F.lit(True))
    g = F.col("geometry")
    has_geom = g.isNotNull() & (F.size(g) > 0)
    df = keyed.join(invalid, "_row", "left")
    return df.groupBy(F.col("STE_CODE26").alias("ste_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(g.isNull()).alias("null_geometry"),
        F.count_if(g.isNotNull() & (F.size(g) == 0)).alias("empty_geometry"),
        F.count_if(has_geom & (F.size(g) == 1)).alias("single_part"),
        F.count_if(has_geom & (F.size(g) > 1)).alias("multi_part"),
        F.count_if(has_geom & F.exists(g, lambda p: F.size(p) > 1)).alias("with_holes"),
        F.count_if(F.coalesce(F.col("_invalid"), F.lit(False))).alias("invalid_geometry"),
    )
