"""How far the vocabulary of each source strays from its language and from the other sources.

Every term that enough documents of a language use gets a share in the
language and in each of its sources: a whole number of billionths, smoothed so
that unseen terms count too. Two lists show what is odd about a source: its
distance to every other source of the language, and the terms it uses more
than the language does.

The second list needs no shares to throw out nearly all terms. A term that is
more frequent in the source, rarer in the language and earlier in the alphabet
than another one ranks before it whatever the totals are. So each partition
keeps only the terms that fewer than k others dominate in this way (a
skyband), the skybands are merged, and only what is left is ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.llm.textscan import slices, words
from regionlens.session import run_dir

UNIT = 1_000_000_000        # shares are counted in billionths
SMOOTHING = 5               # added to every count

# A term is a run of letters; every character beyond ASCII counts as one.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[:128] = True
SEPARATORS[65:91] = SEPARATORS[97:123] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Rows that a task holds before it reduces them.
_HELD_ROWS = 1 << 19


def _slice_terms(buf: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, count and documents of each term that each group of texts uses."""
    starts, ends, first = words(buf, offsets, SEPARATORS)
    ends_at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = _LOWER[buf[~SEPARATORS[buf]]]
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends_at), pa.py_buffer(letters)).dictionary_encode()
    size = max(1, len(terms.dictionary))
    document = np.repeat(np.arange(len(group)), np.diff(first))
    uses, count = np.unique(document * size + terms.indices.to_numpy(), return_counts=True)
    key, at = np.unique(group[uses // size] * size + uses % size, return_inverse=True)
    return (key // size, terms.dictionary.take(pa.array(key % size)),
            np.bincount(at, count, len(key)).astype(np.int64), np.bincount(at, minlength=len(key)))


def _pairs(lang: pa.Array, source: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """A number for each row's (lang, source), and the values that the numbers stand for."""
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    pair = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    return pair, lang.dictionary, source.dictionary


def _count_terms(batches):
    """Counts of (lang, source, term), added up as far as a task can hold them."""
    keys, held, rows = ["lang", "source", "term"], [], 0

    def total():
        found = pa.concat_tables(held).group_by(keys).aggregate([("count", "sum"), ("documents", "sum")])
        return found.select([*keys, "count_sum", "documents_sum"]).rename_columns([*keys, "count", "documents"])

    for batch in batches:
        group, langs, sources = _pairs(batch.column("lang"), batch.column("source"))
        for a, b, buf, offsets in slices(batch.column("text")):
            at, term, count, documents = _slice_terms(buf, offsets, group[a:b])
            held.append(pa.table({
                "lang": langs.take(pa.array(at // len(sources))), "source": sources.take(pa.array(at % len(sources))),
                "term": term, "count": count, "documents": documents}))
            rows += len(at)
            if rows > _HELD_ROWS:
                held = [total()]
                rows = len(held[0])
                if rows > _HELD_ROWS // 2:
                    yield from held[0].to_batches(10_000)
                    held, rows = [], 0
    if held:
        yield from total().to_batches(10_000)


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Terms that at least `min_documents` documents of a language use.

    Returns lang, term, count and `sources`: a list of (source, count) without
    the sources that never use the term.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, count long, documents long")
    # One shuffle serves both sums: all sources of a term come to one place,
    # with one row for each task and source at most.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("sources"),
        F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).drop("documents")


def skyband(count: np.ndarray, lang_count: np.ndarray, term: pa.Array, k: int) -> np.ndarray:
    """Indices of the terms that fewer than `k` others dominate.

    A term dominates another one if its count is not lower, its count in the
    language is not higher and it comes earlier in UTF-8 order.
    """
    rank = np.empty(len(term), np.int64)
    rank[pc.sort_indices(term).to_numpy()] = np.arange(len(term))
    order = np.lexsort([rank, lang_count, -count])
    kept = np.zeros(0, np.int64)
    for i in range(0, len(order), 256):
        # Dominators come earlier in this order, and those that are kept suffice to count to k.
        part = order[i:i + 256]
        part = part[_dominators(part, kept, lang_count, rank, k) < k]
        both = np.concatenate([kept, part])
        kept = np.concatenate([kept, part[_dominators(part, both, lang_count, rank, k, len(kept)) < k]])
    return kept


def _dominators(part: np.ndarray, others: np.ndarray, lang_count: np.ndarray, rank: np.ndarray, k: int,
                before: int | None = None) -> np.ndarray:
    """How many `others` dominate each term of `part`; with `before`, part stands in `others` from there."""
    beats = (lang_count[others] <= lang_count[part][:, None]) & (rank[others] < rank[part][:, None])
    if before is not None:
        beats &= np.arange(len(others)) < before + np.arange(len(part))[:, None]
    return beats.sum(axis=1)


def _keep_skybands(k: int):
    """A task that keeps the skyband of each (lang, source) among its rows."""
    def reduce(table: pa.Table) -> pa.Table:
        group, _, _ = _pairs(table["lang"].combine_chunks(), table["source"].combine_chunks())
        count, lang_count = table["count"].to_numpy(), table["lang_count"].to_numpy()
        order = np.argsort(group, kind="stable")
        kept = [at[skyband(count[at], lang_count[at], table["term"].combine_chunks().take(pa.array(at)), k)]
                for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]
        return table.take(pa.array(np.concatenate(kept)))

    def run(batches):
        held, rows, limit = [], 0, _HELD_ROWS
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            rows += len(batch)
            if rows > limit:
                held = [reduce(pa.concat_tables(held))]
                rows = len(held[0])
                limit = rows + _HELD_ROWS
        if rows:
            yield from reduce(pa.concat_tables(held)).to_batches(10_000)

    return run


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total) by long division, three digits at a time, within 64 bits."""
    share = np.zeros_like(count)
    for _ in range(3):
        count = count * 1000
        share = share * 1000 + count // total
        count = count % total
    return share + 1


def _add_distances(batches):
    """Sum of |share - share| over the terms of a task, for every two sources of a language."""
    found, size = {}, 0
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for i, name in enumerate(lang.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(lang.indices, i))
            names = rows.column("names")[0].values
            total = np.array(rows.column("totals")[0].as_py(), np.int64)
            uses = rows.column("sources")
            term = np.repeat(np.arange(len(rows)), pc.list_value_length(uses).to_numpy())
            counts = np.full((len(rows), len(names)), SMOOTHING, np.int64)
            source, count = uses.flatten().flatten()
            counts[term, pc.index_in(source, names).to_numpy()] += count.to_numpy()
            shares = _shares(counts, total)
            if name not in found:
                found[name] = names, np.zeros((len(names), len(names)), np.int64)
                size += len(names) ** 2
            for j in range(len(names)):
                found[name][1][j] += np.abs(shares - shares[:, j:j + 1]).sum(axis=0)
            if size > 1 << 24:
                yield from _distance_rows(found)
                found, size = {}, 0
    yield from _distance_rows(found)


def _distance_rows(found: dict):
    for lang, (names, sums) in found.items():
        for source, values in zip(names, sums):
            yield pa.record_batch({"lang": pa.array([lang] * len(names)), "source": pa.array([source.as_py()] * len(names)),
                                   "item": names, "value": values})


def audit_sources(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    Takes the columns lang, source and text; other columns are ignored. Returns
    lang, source, part, item, value and rank (from 1, highest value first, ties
    in UTF-8 order of the item):

    - part `pair`: item is every other source of the language, and value the sum
      of the differences between their shares over all kept terms;
    - part `term`: item is a term whose share in the source exceeds its share in
      the language, and value is the excess; the first `top_terms` are listed.

    Null lang, source and text count as empty ones, a repeated row as one more
    document. Sources without kept terms are compared all the same: with no
    kept terms in the whole language every distance is 0. A language with one
    source has no pairs. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    path = run_dir(spark, "kept-terms")
    kept_terms(docs, min_documents).write.parquet(path)
    kept = spark.read.parquet(path)
    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))

    # One row for each source, and one for each language with the list of its sources.
    sources = docs.select("lang", "source").distinct().join(
        uses.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_words"))
    smoothed = F.coalesce("words", F.lit(0)) + SMOOTHING * F.coalesce("terms", F.lit(0))
    sources = sources.join(terms, "lang", "left").select(
        "lang", "source", smoothed.alias("total"), (F.col("lang_words") + SMOOTHING * F.col("terms")).alias("lang_total"))
    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("list")) \
        .select("lang", F.col("list.source").alias("names"), F.col("list.total").alias("totals"))

    distances = kept.select("lang", "sources").join(langs, "lang").mapInArrow(
        _add_distances, "lang string, source string, item string, value long")
    every = langs.select("lang", "names", F.explode("names").alias("source")) \
        .select("lang", "source", F.explode("names").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = every.unionByName(distances).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    tops = _keep_skybands(top_terms)
    leading = uses.mapInArrow(tops, uses.schema).repartition("lang", "source").mapInArrow(tops, uses.schema)
    share = "1 + (cast({0} + %d as decimal(28, 0)) * %d) div {1}" % (SMOOTHING, UNIT)
    excess = leading.join(sources, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        F.expr(f"({share.format('count', 'total')}) - ({share.format('lang_count', 'lang_total')})").alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), rank).select(columns).unionByName(
        excess.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(columns))
