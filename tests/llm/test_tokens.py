"""Token files and token counts agree with the tokenizer library on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionlens.llm.token_counts import token_counts
from regionlens.llm.token_files import decode_block, encode_block, part_offsets, read_token_files, write_token_files

# Texts made up for these tests: white space of all kinds, contractions,
# letters that combine or change with case, and strings of special tokens.
PIECES = [*"ab Z's'd  \n\n\t.,!5 9é×÷ÀßİΣ中_\x1c\x7f\x85\xa0́ ", "<|endoftext|>", "<|", "the ", "'ll", " 's"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = ["".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "word " * 5000, *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, part string, n_tokens int").repartition(5)


def _library(name, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no tokenizers")
    tokenizer = Tokenizer.from_file(path)
    return path, [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_hold_the_ids_of_whole_texts_in_order(spark, docs, texts, tmp_path):
    path, expected = _library("word_bpe_49k.json", texts)
    out = str(tmp_path / "tokens")
    write_token_files(docs, out, path, end_id=2)
    rows = read_token_files(spark, out).join(part_offsets(spark, out), "part") \
        .withColumn("start", F.col("before") + F.col("first_token")).orderBy("doc_id").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == [i * 3 for i in range(len(texts))]
    for row, ids in zip(rows, expected):
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids) + 1)
        start += len(ids) + 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(docs, texts, name):
    path, expected = _library(name, texts)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path).collect()}
    assert found == {i * 3: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(texts, expected))}


def test_an_empty_table_gives_no_rows(spark, docs, tmp_path):
    path, _ = _library("word_bpe_49k.json", [])
    write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert token_counts(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("most, n", [(3, 10), (300, 1001), (70_000, 200_000), (1, 0)])
def test_blocks_decode_to_what_was_encoded(most, n):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.int32)
    book, control, data = encode_block(ids)
    assert zlib.crc32(decode_block(book, control, data, n).astype("<u4")) == zlib.crc32(ids.astype("<u4"))
    assert len(control) == -(-n // 4)
    if n:
        counts = np.bincount(ids)[np.frombuffer(book, "<u4")]
        assert (np.diff(counts) <= 0).all()
