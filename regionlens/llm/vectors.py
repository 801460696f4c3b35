"""Nearest neighbours by inner product through a tree of k-means centres.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf it descends to. A query walks the tree best branch first with a priority
queue and searches the leaves in that order. How many leaves are searched is
calibrated on queries whose true neighbours are known from a full scan; where
these hold too few rows, the query goes on to further leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.session import run_dir

# Vectors, and queries, of a leaf that one task compares at once; where a leaf has more, both are split.
PART_ROWS = 20_000

# Queries whose leaves are listed at once, and copies of queries that leave a task in one batch.
ROUTED_QUERIES = 256
ROUTED_ROWS = 4096

# Vectors that a leaf is meant to hold; larger tables get a deeper tree.
LEAF_ROWS = 1_000
_SEED = 7


def _matrix(column) -> np.ndarray:
    """A column of equally long number lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class CentreTree:
    """Hierarchical k-means: every inner node has up to `branches` centres."""

    def __init__(self, sample: np.ndarray, branches: int, levels: int):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []     # centres; child nodes, or -1 - leaf
        self.leaves = 0
        self._grow(sample, branches, levels, np.random.default_rng(_SEED))

    def _grow(self, rows: np.ndarray, branches: int, levels: int, rng) -> int:
        kinds = np.unique(rows, axis=0)
        if not levels or len(kinds) < 2 * branches:
            self.leaves += 1
            if not self.nodes:      # a single leaf still needs a root
                self.nodes.append((rows[:1], [-1]))
            return -self.leaves
        centres = kinds[rng.permutation(len(kinds))[:branches]]
        for _ in range(12):
            own = self.closest(rows, centres)
            centres = np.stack([rows[own == c].mean(axis=0) for c in np.unique(own)])
        own = self.closest(rows, centres)
        used = np.unique(own)
        at = len(self.nodes)
        self.nodes.append((centres[used], []))
        self.nodes[at][1].extend(self._grow(rows[own == c], branches, levels - 1, rng) for c in used)
        return at

    @staticmethod
    def closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """The nearest centre of each row."""
        return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        out, work = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while work:
            node, at = work.pop()
            centres, children = self.nodes[node]
            own = self.closest(rows[at], centres)
            for c, child in enumerate(children):
                if child < 0:
                    out[at[own == c]] = -1 - child
                elif (own == c).any():
                    work.append((child, at[own == c]))
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            centres, children = self.nodes[node]
            for score, child in zip((centres @ query).tolist(), children):
                heapq.heappush(queue, (-score, child))

    def search_plan(self, query: np.ndarray, visits: int, sizes: np.ndarray, k: int) -> list[int]:
        """The first `visits` leaves, and further ones until they hold `k` rows besides the query's own."""
        found, rows = [], 0
        for leaf in self.walk(query):
            if len(found) >= visits and rows > k:
                break
            found.append(leaf)
            rows += sizes[leaf]
        return found


def _top(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, names: np.ndarray, k: int):
    """The k best rows of each query, other than itself: query place, row place, score."""
    rough = queries @ rows.T
    rough[names[:, None] == ids] = -np.inf
    margin = 1e-9 * (1 + np.abs(rough[np.isfinite(rough)]).max(initial=0))
    kth = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    at, scores, places = [], [], []
    for q, least in enumerate(kth):
        some = np.flatnonzero((rough[q] >= least - margin) & (rough[q] > -np.inf))
        exact = (rows[some] * queries[q]).sum(axis=1)       # equal vectors get equal scores
        best = np.lexsort([ids[some], -exact])[:k]
        at.append(np.full(len(best), q))
        places.append(some[best])
        scores.append(exact[best])
    return np.concatenate(at), np.concatenate(places), np.concatenate(scores)


def _routed(queries: pa.RecordBatch, plan: Callable[[np.ndarray], list[int]]) -> Iterator[pa.RecordBatch]:
    """Each query once for every leaf of its plan, in batches of at most ROUTED_ROWS rows.

    A large table has thousands of leaves, so the copies of one batch of queries may not fit in memory.
    """
    for start in range(0, queries.num_rows, ROUTED_QUERIES):
        some = queries.slice(start, ROUTED_QUERIES)
        plans = [plan(q) for q in _matrix(some.column("query"))]
        at = np.repeat(np.arange(len(plans)), [len(p) for p in plans])
        leaves = np.concatenate(plans).astype(np.int32)
        for i in range(0, len(at), ROUTED_ROWS):
            rows = pa.array(at[i:i + ROUTED_ROWS])
            yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in some.columns), pa.array(leaves[i:i + ROUTED_ROWS])],
                                             names=["query_id", "query", "leaf"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query over all parts, ties to the smaller vec_id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """True neighbours of a few queries, with their leaves, by scanning every vector."""
    names, points = np.array([q for q, _ in queries]), np.array([v for _, v in queries], np.float64)

    def scan(batches):
        for batch in batches:
            rows, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            q, at, scores = _top(points, rows, ids, names, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[q]), pa.array(ids[at]), pa.array(scores), batch.column("leaf").take(pa.array(at))],
                names=["query_id", "vec_id", "score", "leaf"])

    return _ranked(vectors.select("vec_id", "embedding", "leaf").mapInArrow(
        scan, "query_id long, vec_id long, score double, leaf int"), k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with finite, not all zero components, as doubles; of several lengths, the most common."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good & F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, sample_rows: int = 20_000, branches: int = 8,
                       calibration_queries: int = 200, recall: float = 0.97) -> DataFrame:
    """The `k` nearest other vectors of each row that `is_query` (SQL) selects.

    Returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision); a query has fewer than `k` rows only if there are fewer
    other vectors. vec_id must be unique. The tree gets deeper with the number of
    vectors, as far as its sample of at most `sample_rows` rows can tell leaves
    apart, and files every row. The number of
    leaves searched is the smallest that reaches `recall` on at most
    `calibration_queries` queries against a full scan. See `usable_vectors`
    for the rows that take part. Without queries there are no rows.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "neighbours")
    order = F.xxhash64(F.lit(_SEED), "vec_id")
    rows = usable_vectors(vectors)
    sample = rows.orderBy(order, "vec_id").limit(sample_rows).select("embedding").toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], schema)
    levels = max(2, math.ceil(math.log(max(1, rows.count() / LEAF_ROWS), branches)))
    tree = CentreTree(_matrix(sample["embedding"]), branches, levels)

    def file(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.file(_matrix(batch.column("embedding")))))

    rows.mapInArrow(file, "vec_id long, embedding array<double>, leaf int").write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    some = [(r[0], r[1]) for r in queries.orderBy(F.xxhash64(F.lit(_SEED), "query_id"), "query_id").limit(calibration_queries).collect()]
    if not some:
        return spark.createDataFrame([], schema)
    visits = _calibrated_visits(tree, some, _exact_neighbours(filed, some, k).select("query_id", "leaf").collect(), recall)

    # At most one row for each leaf, whose number the sample bounds.
    counts = filed.groupBy("leaf").count()
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, n in counts.collect():
        sizes[leaf] = n

    def route(batches):
        for batch in batches:
            yield from _routed(batch, lambda q: tree.search_plan(q, visits, sizes, k))

    queries.mapInArrow(route, "query_id long, query array<double>, leaf int").write.parquet(f"{folder}/routed")
    routed = spark.read.parquet(f"{folder}/routed")
    parts, blocks = ((F.floor(F.col(c) / PART_ROWS) + 1).cast("int").alias(name) for c, name in (("count", "parts"), ("asked", "blocks")))
    split = F.broadcast(counts.join(routed.groupBy("leaf").agg(F.count("*").alias("asked")), "leaf").select("leaf", parts, blocks))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(key: str, n: str):
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    # Each block of queries meets each part of its leaf once.
    sent = routed.join(split, "leaf").select("query_id", "query", "leaf", every("parts").alias("part"), one("query_id", "blocks").alias("block"))
    stored = filed.join(split, "leaf").select("vec_id", "embedding", "leaf", one("vec_id", "parts").alias("part"), every("blocks").alias("block"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not (asked.num_rows and there.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        names, ids, found = asked["query_id"].to_numpy(), there["vec_id"].to_numpy(), []
        points, stored_rows = _matrix(asked["query"]), _matrix(there["embedding"])
        for i in range(0, len(names), 256):
            q, at, scores = _top(points[i:i + 256], stored_rows, ids, names[i:i + 256], k)
            found.append((names[i + q], ids[at], scores))
        return pa.table({n: pa.array(np.concatenate(c)) for n, c in zip(("query_id", "vec_id", "score"), zip(*found))})

    found = sent.groupBy("leaf", "part", "block").cogroup(stored.groupBy("leaf", "part", "block")) \
        .applyInArrow(search, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(tree: CentreTree, queries, neighbours, recall: float) -> int:
    """The fewest leaves that hold `recall` of the known neighbours, widened step by step."""
    wanted: dict[int, list[int]] = {}
    for query_id, leaf in neighbours:
        wanted.setdefault(query_id, []).append(leaf)
    walks = [(list(tree.walk(np.array(v))), wanted.get(q, [])) for q, v in queries]
    places = np.sort([{leaf: n for n, leaf in enumerate(walk)}[leaf] for walk, leaves in walks for leaf in leaves])
    visits = 1
    while len(places) and np.searchsorted(places, visits) < recall * len(places):
        visits += 1
    return visits
