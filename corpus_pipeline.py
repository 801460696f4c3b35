"""The corpus pipeline: from raw documents to a mixed, sharded training set.

Each stage takes (spark, docs, data_dir) and returns a table; `run` writes
every stage's table to the shared folder and reads it back for the next one.
All stages but the last return the columns of their input. Any column but
doc_id, text and source may be missing, and more may be there. Null values,
repeated rows and an empty table are fine; each stage says what they give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm.contamination import find_contamination
from regionlens.llm.corpus_jobs import GOOD_SCORE, quality_network
from regionlens.llm.mixing import mix_sources, word_count
from regionlens.llm.quality import score_quality
from regionlens.llm.sharding import assign_shards
from regionlens.llm.simhash import near_duplicate_groups
from regionlens.session import run_dir
from regionlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the labels of the documents given.

    Equal texts share one fate, and a null text counts as an empty one. Without
    labels the network knows nothing, so all documents stay.
    """
    network = quality_network(docs, read_table(spark, data_dir, "labels"))
    if network is None:
        return docs
    return score_quality(docs, network, keep=docs.columns).where(F.col("score") >= GOOD_SCORE).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Exactly one document of each near-duplicate group: the one with the smallest doc_id.

    A null doc_id comes after all others; of rows with the same doc_id, any one stays.
    """
    # Row numbers hold only once written: computed again, they could fall on other rows.
    path = run_dir(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words=3, max_distance=2)
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    first = rows.select("row", order.alias("order")).join(groups.withColumnRenamed("doc_id", "row"), "row") \
        .groupBy("component_id").agg(F.min_by("row", "order").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages.

    A null text has no passages and stays; so do all documents if the benchmark is empty.
    """
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), keep=docs.columns)
    return found.where("not contaminated").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    A null source is a source of its own. Documents without words stay only in
    whole repeats of their source. Repeated rows are taken alike.
    """
    mixed = mix_sources(docs, "doc_id", "source", word_count("text"), weights=(5, 2, 1), max_repeats=3)
    return mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard (of 16) and their place in it.

    Columns `shard` and `slot` that the documents already have are replaced.
    Rows with one doc_id, and all with a null one, share a shard.
    """
    return assign_shards(docs.drop("shard", "slot"), "doc_id", [1.0] * 16).select("document.*", "shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the whole `documents` table."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
