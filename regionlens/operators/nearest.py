"""Distance from every point to the nearest of many others, or of many edges.

Neither side is scanned for the other. The targets are summed up in nested
square cells, each with the box around its targets. Every point descends from
the largest cell and keeps only those that can still hold its nearest target, a
handful at each level whatever the density.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cell sizes in metres, each a multiple of the next; the first spans the whole projection.
CELL_METRES = (2 ** 26, 2 ** 20, 2 ** 17, 2 ** 14, 2 ** 11, 2 ** 8)

# The same for region edges, which are far fewer and longer.
EDGE_CELL_METRES = (2 ** 26, 2 ** 19, 2 ** 16, 2 ** 13)

# Boxes of a level are broadcast where the whole projection has no more cells than this.
MOST_BROADCAST_CELLS = 2 ** 20


def _cell(size: int, right: int = 0, up: int = 0) -> Column:
    """The cell of (X, Y), or one some cells away from it.

    Coordinates are shifted so that one largest cell holds them all.
    """
    half = CELL_METRES[0] // 2
    return F.struct(*[(F.floor((F.col(c) + half) / size) + away).alias(c) for c, away in (("X", right), ("Y", up))])


def _squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def near_cells(points: DataFrame, targets: DataFrame, sizes: tuple = CELL_METRES) -> DataFrame:
    """(X, Y, cell): the innermost cells that can hold the target nearest to each point.

    `points` has distinct (X, Y) in planar metres. A target belongs to the cell
    of its (X, Y) and reaches over the box x1 to x2, y1 to y2. Each of `sizes` is
    a multiple of the next.
    """
    x, y, zero = F.col("X"), F.col("Y"), F.lit(0.0)
    found = points.select("X", "Y").withColumn("cell", _cell(sizes[0]))
    for outer, inner in zip(sizes, sizes[1:]):
        boxes = targets.groupBy(_cell(outer).alias("cell"), _cell(inner).alias("inner")).agg(
            F.min("x1").alias("x1"), F.max("x2").alias("x2"), F.min("y1").alias("y1"), F.max("y2").alias("y2"))
        if (sizes[0] // inner) ** 2 <= MOST_BROADCAST_CELLS:
            boxes = F.broadcast(boxes)
        least = _squared(F.greatest(F.col("x1") - x, x - F.col("x2"), zero), F.greatest(F.col("y1") - y, y - F.col("y2"), zero))
        most = _squared(F.greatest(x - F.col("x1"), F.col("x2") - x), F.greatest(y - F.col("y1"), F.col("y2") - y))
        found = found.join(boxes, "cell").select("X", "Y", "inner", least.alias("least"), most.alias("most")) \
            .withColumn("bound", F.min("most").over(Window.partitionBy("X", "Y"))) \
            .where(F.col("least") <= F.col("bound") * (1 + 1e-9)).select("X", "Y", F.col("inner").alias("cell"))
    return found


def _close_cells(targets: DataFrame) -> list[int]:
    """Two cell sizes at which most points have a target in reach, but only a few of them."""
    sizes = [2 ** n for n in range(4, 21, 2)]
    n, *cells = targets.agg(F.count("*"), *[F.approx_count_distinct(_cell(s)) for s in sizes]).first()
    first = next((s for s, occupied in zip(sizes, cells) if n >= 3 * occupied), sizes[-1])
    return [first, 4 * first]


def nearest_distance(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct (X, Y) of `points` with `distance` to the nearest (X, Y) of `targets`.

    Coordinates are planar metres. Without targets there are no rows. Most points
    find their target in the cells around their own, where each point is moved
    once; only those without one nearby descend through the nested cells.
    """
    targets = targets.select("X", "Y").distinct().checkpoint()
    near = targets.select(F.col("X").alias("tx"), F.col("Y").alias("ty"), "X", "Y")
    distance = F.sqrt(_squared(F.col("X") - F.col("tx"), F.col("Y") - F.col("ty")))
    left, done = points.select("X", "Y").distinct(), []
    for size in _close_cells(targets):
        around = near.select("tx", "ty", F.explode(F.array(*[_cell(size, i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("cell"))
        # The cell leads the grouping, so points stay where the join has put them.
        met = left.withColumn("cell", _cell(size)).join(around, "cell", "left") \
            .groupBy("cell", "X", "Y").agg(F.min(distance).alias("distance")).select("X", "Y", "distance").checkpoint()
        close = F.coalesce(F.col("distance") <= size * (1 - 1e-9), F.lit(False))
        done.append(met.where(close))
        left = met.where(~close).select("X", "Y")
    found = near_cells(left, targets.select(
        "X", "Y", F.col("X").alias("x1"), F.col("X").alias("x2"), F.col("Y").alias("y1"), F.col("Y").alias("y2")))
    far = found.join(near.select("tx", "ty", _cell(CELL_METRES[-1]).alias("cell")), "cell").groupBy("X", "Y").agg(F.min(distance).alias("distance"))
    return reduce(DataFrame.unionByName, done, far)


def edge_candidates(points: DataFrame, edges: DataFrame, sizes: tuple = EDGE_CELL_METRES) -> DataFrame:
    """Every point of `points` (distinct X, Y) with the edges that can be nearest to it.

    `edges` has end points (X1, Y1) and (X2, Y2); an edge belongs to the cell of
    its middle.
    """
    targets = edges.withColumns({
        "X": (F.col("X1") + F.col("X2")) / 2, "Y": (F.col("Y1") + F.col("Y2")) / 2,
        "x_1": F.least("X1", "X2"), "x_2": F.greatest("X1", "X2"), "y_1": F.least("Y1", "Y2"), "y_2": F.greatest("Y1", "Y2")})
    boxes = targets.select("X", "Y", *[F.col(f"{a}_{n}").alias(f"{a}{n}") for a in "xy" for n in "12"])
    return near_cells(points, boxes, sizes).join(targets.select(_cell(sizes[-1]).alias("cell"), *edges.columns), "cell").drop("cell")
