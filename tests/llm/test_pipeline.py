"""Stages of the corpus pipeline on made-up documents with odd rows and clashing column names."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot string, size string, score string"


def _row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, 1, "old", "old", "old", "old")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts are words; bad ones are full of signs. One benchmark item is quoted by document 5."""
    rng, path = random.Random(1), str(tmp_path_factory.mktemp("corpus"))

    def text(good):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "&&&&") for _ in range(60))
    item = " ".join(f"item{i}x" for i in "abcdefghijklmnop")
    rows = [_row(i, text(i % 4 != 3), rng.choice(["a", "b", None])) for i in range(200)]
    rows[5] = _row(5, item + " " + text(True))
    rows += [rows[8], rows[8], _row(300, rows[12][1]), _row(None, rows[12][1]), _row(None, text(True)), _row(301, None), _row(302, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 3)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df):
    return Counter(r["doc_id"] for r in df.collect())


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = _ids(docs)
    good = pipeline.keep_good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    kept = _ids(good)
    assert sum(i in kept for i in range(200) if i % 4 == 3) <= 2
    assert sum(i in kept for i in range(200) if i % 4 != 3) >= 148 and kept[8] == 3
    clean = pipeline.drop_benchmark_copies(spark, docs, folder)
    assert clean.columns == docs.columns and every - _ids(clean) == Counter({5: 1})
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and max(_ids(mixed.where("doc_id < 200 and doc_id != 8")).values()) <= 3
    shards = pipeline.deal_into_shards(spark, docs, folder)
    assert _ids(shards) == every and Counter(shards.columns) == Counter(docs.columns)
    places = {(r["shard"], r["slot"]) for r in shards.collect()}
    assert len(places) == sum(every.values()) and all(isinstance(s, int) and 0 <= s < 16 for s, _ in places)


def test_no_stage_fails_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_the_whole_run(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert 5 not in kept and 300 not in kept and len(kept) > 100
    assert sum(i is not None and i < 200 and i % 4 == 3 for i in kept) <= 2
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
