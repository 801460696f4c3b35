"""Sharding, mixing, quality scores, vector search and revisits on small made-up rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regionlens.llm import mixing, vectors
from regionlens.llm.mixing import fit_budget, mix_sources, source_targets, word_count
from regionlens.llm.quality import labelled_sample, score_quality, train
from regionlens.llm.revisits import canonical_url, resolve_revisits
from regionlens.llm.sharding import assign_shards


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard")) \
        .unionByName(spark.createDataFrame([(None, "y"), (None, "y"), (3, "z")], "doc_id long, shard string"))
    rows = assign_shards(docs, "doc_id", [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    assert len(rows) == 20_003
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [round(len(slots[i]) / 5000, 1) for i in range(3)] == [1.0, 1.0, 2.0]
    assert 0.18 < sum(r["grown_shard"] == 3 for r in rows) / 20_000 < 0.22
    assert len({r["shard"] for r in rows if r["document"]["doc_id"] is None}) == 1
    assert assign_shards(docs.limit(0), "doc_id", [1.0]).count() == 0


def test_targets_follow_the_weights_up_to_the_limit():
    # 100 words by 5:2:1 are 62.5, 25 and 12.5; `a` stops at 30, and 70 are shared 2:1.
    assert source_targets({"b": 60, "a": 10, None: 30}, (5, 2, 1), 3) == pytest.approx({"a": 30, "b": 140 / 3, None: 70 / 3})
    assert source_targets({"a": 0}, (5,), 3) == {"a": 0}
    assert source_targets({}, (5,), 3) == {}


def test_budgets_are_met_as_well_as_any_choice_could():
    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = rng.choice(np.arange(3, 40), 5, replace=False)
        counts = rng.integers(1, 3, 5)
        budget = int(rng.integers(0, lengths @ counts + 3))
        take = fit_budget(lengths, counts, budget)
        assert ((take >= 0) & (take <= counts)).all()
        sums = {int(np.dot(c, lengths)) for c in itertools.product(*(range(n + 1) for n in counts))}
        below = budget - max(s for s in sums if s <= budget)
        above = min((s for s in sums if s >= budget), default=budget) - budget
        assert abs(lengths @ take - budget) <= max(below, above)
    lengths, counts = np.arange(1, 500), np.full(499, 20)
    assert lengths @ fit_budget(lengths, counts, 777_777) == 777_777


@pytest.mark.parametrize("broadcast_rows", [1 << 20, 0])
def test_each_source_comes_near_its_target_and_reruns_agree(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.choice([5, 5, 5, rng.randrange(300)])) for i in range(3000)]
    rows += [(9000, "a", None), (9001, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    mixed = mix_sources(docs, "doc_id", "source", word_count("text"), (5, 2, 1)).cache()
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("document.source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                                  F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 1
        assert r["most"] <= 3
    again = mix_sources(docs.repartition(7), "doc_id", "source", word_count("text"), (5, 2, 1))
    assert again.select("document.doc_id", "copies").exceptAll(mixed.select("document.doc_id", "copies")).count() == 0
    assert mix_sources(docs.limit(0), "doc_id", "source", word_count("text"), (1,)).count() == 0


def test_quality_is_learned_from_the_text_alone(spark):
    """Made-up texts: bad ones carry runs of signs somewhere, good ones none."""
    rng = random.Random(9)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(30, 300))]
        at = rng.randrange(len(words) - 20)
        return " ".join(words if good else [*words[:at], *(w + "&&&" for w in words[at:at + 20]), *words[at + 20:]])

    labels = [rng.random() < 0.7 for _ in range(500)]
    network = train([text(x) for x in labels], labels, steps=150)
    rows = [(i, text(i % 2), 0.5) for i in range(200)] + [(900, None, 0.5), (901, "", 0.5), (902, "ok " * 100_000, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = {r["document"]["doc_id"]: r["score"] for r in score_quality(docs, network, ["score", "doc_id", "text"]).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] > 0.5) == bool(i % 2) for i in range(200)]) > 0.95
    assert found[900] == found[901]
    assert score_quality(docs.limit(0), train([], []), ["doc_id"]).count() == 0


def test_long_documents_can_teach_quality(spark):
    docs = spark.createDataFrame([(1, "long " * 50_000), (2, None), (3, "short"), (4, "unlabelled")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    texts, quality = labelled_sample(docs, labels, 10)
    assert texts == ["long " * 50_000, None, "short"] and quality == [0, 1, 1]
    assert len(labelled_sample(docs, labels, 2)[0]) == 2


def test_nearest_vectors_reach_the_recall_and_break_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_ROWS", 30)       # large leaves and many queries are split
    monkeypatch.setattr(vectors, "LEAF_ROWS", 5)        # and the tree gets three levels
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1200, 8)).astype(np.float32)
    points[300:700] = points[0]                         # one vector held by a third of the rows
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [1.0] * 7 + [None]), (2060, [float("nan")] * 8), (2080, [float("inf")] * 8), (2100, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vectors.nearest_neighbours(table, "vec_id % 20 = 0", k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1200, 20))
    exact, hits = points.astype(np.float64), 0
    for q, near in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        assert [s for _, s in near] == [scores[v] for v, _ in near] and q not in dict(near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        scores[q] = -np.inf
        hits += len({v for v, _ in near} & set(np.lexsort([np.arange(1200), -scores])[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9
    assert [v for v, _ in found[0]] == list(range(300, 320))


def test_a_rare_vector_among_groups_of_copies_gets_all_its_neighbours(spark):
    points = np.repeat(10 * np.eye(24), 50, axis=0)
    points[0] = -100                                    # alone in its leaf
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    rows = vectors.nearest_neighbours(table, "vec_id % 20 = 0", k=20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in rows} == dict.fromkeys(range(0, 1200, 20), 20)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    rows = vectors.nearest_neighbours(table, "vec_id = 0").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 4.0), (0, 2, 2, 1.5)]
    assert vectors.nearest_neighbours(table, "vec_id = 7").count() == 0
    assert vectors.nearest_neighbours(table.limit(0), "true").count() == 0


def _record(i, url, day, revisit, headers, payload=None):
    return (i, url, dt.datetime(2026, 1, 1) + dt.timedelta(days=day), revisit, headers, payload, "extra")


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        _record(1, "http://www.Example.com:80/a?y=2&x=1", 0, False, {"ETag": '"1"', "Content-Length": "3", "Age": "1"}, "one"),
        _record(2, "https://example.com/a?x=1&y=2#top", 100, False, {"ETag": '"2"', "Age": "1"}, "two"),
        _record(3, "example.com/a?x=1&y=2", 50, True, {"etag": 'W/"1"', "content-length": "0", "AGE": "9"}),
        _record(4, "http://example.com/a?x=1&y=2", 400, True, {"ETag": '"1"'}),
        _record(5, "http://example.com/a?x=1&y=2", -1, True, None),
        _record(6, "http://example.com/a?x=1&y=2", 101, True, None),
        _record(7, None, 5, True, {"A": "1", "a": "2"}),
        _record(8, "http://example.com/A", 5, True, {}),
        _record(9, "http://d.org", 5, False, {"Last-Modified": "Mon"}, None),
        _record(10, "http://d.org/", 5, True, {"Last-Modified": "Tue", "etag": "5"}),
    ]
    schema = ("record_id long, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>, payload string, "
              "outcome string")
    records = spark.createDataFrame(rows, schema)
    found = {r["record_id"]: (r["original_id"], r["outcome"], r["payload"], r["headers"]) for r in resolve_revisits(records).collect()}
    assert found == {
        3: (1, "resolved", "one", {"etag": '"1"', "content-length": "3", "age": "9"}),
        4: (2, "validator_mismatch", None, {"etag": '"1"'}),
        5: (None, "no_earlier_response", None, {}),
        6: (2, "resolved", "two", {"etag": '"2"', "age": "1"}),
        7: (None, "no_earlier_response", None, {"a": "2"}),
        8: (None, "no_earlier_response", None, {}),
        10: (9, "validator_mismatch", None, {"last-modified": "Tue", "etag": "5"}),
    }
    assert resolve_revisits(records.limit(0)).count() == 0


def test_repeated_records_do_not_multiply(spark):
    rows = [_record(1, "http://a.org", 0, False, {"ETag": "1"}, "one"), _record(2, "http://a.org", 5, True, {"ETag": "1"}),
            _record(3, "http://b.org", 5, True, None)]
    schema = ("record_id long, url string, fetched_at timestamp, is_revisit boolean, headers map<string,string>, payload string, "
              "outcome string")
    found = [(r["record_id"], r["original_id"], r["payload"]) for r in resolve_revisits(spark.createDataFrame(rows * 2, schema)).collect()]
    assert sorted(found) == [(2, 1, "one"), (2, 1, "one"), (3, None, None), (3, None, None)]


def test_spellings_of_one_url(spark):
    urls = ["HTTP://WWW.a.com", "a.com/#x", "https://a.com:443/", "http://a.com/?"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u")).alias("c")).collect()
    assert {r["c"] for r in rows} == {"a.com/"}


def test_queries_that_visit_many_leaves_leave_in_small_batches():
    vectors_of = pa.array([[float(i), 1.0] for i in range(300)], pa.list_(pa.float64()))
    queries = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int64()), vectors_of], names=["query_id", "query"])
    sent = list(vectors._routed(queries, lambda q: list(range(int(q[0]) % 2, 1000))))
    assert max(b.num_rows for b in sent) <= vectors.ROUTED_ROWS
    rows = pa.Table.from_batches(sent)
    assert rows.num_rows == 150 * 1000 + 150 * 999
    assert all(q[0] == i for i, q in zip(rows["query_id"][::997].to_pylist(), rows["query"][::997].to_pylist()))
