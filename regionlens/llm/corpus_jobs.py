"""Corpus jobs: each takes (spark, data_dir) and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm.contamination import find_contamination
from regionlens.llm.language import learn_languages, predict_language
from regionlens.llm.mixing import mix_sources, word_count
from regionlens.llm.quality import QualityNetwork, labelled_sample, score_quality, train
from regionlens.llm.sharding import assign_shards
from regionlens.llm.simhash import near_duplicate_groups
from regionlens.llm.source_audit import audit_sources
from regionlens.llm.substring_dedup import remove_repeated_passages
from regionlens.llm.token_counts import token_counts
from regionlens.llm.token_files import part_offsets, read_token_files, write_token_files
from regionlens.llm.vectors import nearest_neighbours
from regionlens.session import run_dir
from regionlens.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to token files, and list what the files hold.

    Returns doc_id, start (tokens of all documents before it), n_tokens (with
    the end id 2) and ids_crc32, all read back from the files.
    """
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    rows = read_token_files(spark, path).select("doc_id", "part", "first_token", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return rows.join(part_offsets(spark, path), "part").select(
        "doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512 tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many stand in passages of 20 words seen before, and a hash of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), min_words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 equal shards by their doc_id, and show where 17 shards would put them."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * 16, [1.0] * 17).select(
        "document.*", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source with weights 5, 2, 1, repeating, and at most three uses of a document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(docs, "doc_id", "source", F.col("size"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of 3-word shingles differ in at most 2 bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside 13-word benchmark passages, and the items they come from."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings, among all rows."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


# Every fourth document by the checksum of its id is held out of training.
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"

# Labelled documents that the quality network learns from.
TRAINING_ROWS = 5000

# Documents that score below this are rejected.
GOOD_SCORE = 0.7


def quality_network(docs: DataFrame, labels: DataFrame) -> QualityNetwork | None:
    """Train the quality network on labelled documents that are not held out; None if there are none."""
    texts, quality = labelled_sample(docs, labels.where(f"not ({HELD_OUT})"), TRAINING_ROWS)
    return train(texts, quality) if texts else None


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_network(docs, read_table(spark, data_dir, "labels")) or train([], []))
    return scored.select("document.doc_id", "score").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the 50 terms that each source overuses most."""
    return audit_sources(read_table(spark, data_dir, "documents"), min_documents=30, top_terms=50)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from all documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_language(docs, learn_languages(docs.where(f"not ({HELD_OUT})")))
    return found.select("document.doc_id", "lang_pred", "score").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")
