"""Passage removal, near-duplicate groups and contamination against brute force."""

import random
import re

import pytest
import xxhash

import corpus_pipeline
from regionlens.llm import contamination, simhash, substring_dedup
from regionlens.llm.components import connected_components


def _text(rng, n, words=40):
    return "".join(f"w{rng.randrange(words)}{rng.choice([' ', '  ', chr(10), chr(9)])}" for _ in range(n))


@pytest.fixture(scope="module")
def passages():
    """Texts made up for these tests that share passages just above and below the length looked for."""
    rng = random.Random(5)
    shared = [_text(rng, n) for n in (19, 20, 21, 50)]
    texts = [_text(rng, rng.randrange(40)) + rng.choice(shared) + _text(rng, rng.randrange(40)) for _ in range(60)]
    return [*texts, None, "", shared[3] * 3, texts[0], "x " * 300, "  é b"]


@pytest.mark.parametrize("min_words", [20, 5, 2, 1])
def test_repeated_passages_go_and_first_ones_stay(spark, passages, monkeypatch, min_words):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)     # several blocks and buckets
    monkeypatch.setattr(substring_dedup, "BLOCKS_PER_BUCKET", 2)
    ids = random.Random(2).sample(range(1000), len(passages))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, passages)], "doc_id long, text string, block int")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
             for r in substring_dedup.remove_repeated_passages(docs, min_words).collect()}
    seen, expected = set(), {}
    for i, text in sorted(zip(ids, passages)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - min_words + 1):
            window = tuple(words[at:at + min_words])
            if window in seen:
                gone |= set(range(at, at + min_words))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    assert found == expected


def test_rows_without_or_with_equal_ids_are_all_kept(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None)], "doc_id long, text string")
    rows = sorted(((r["doc_id"] or -1), r["n_removed"]) for r in substring_dedup.remove_repeated_passages(docs, 3).collect())
    assert rows == [(-1, 0), (-1, 6), (4, 0), (4, 6)]
    assert substring_dedup.remove_repeated_passages(docs.limit(0), 3).count() == 0


def _groups(nodes, near):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


@pytest.mark.parametrize("full, distance", [(64, 2), (3, 2), (3, 3), (3, 1)])
def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch, full, distance):
    """With `full` = 3 most buckets are crowded, so both ways of linking are taken."""
    monkeypatch.setattr(simhash, "FULL_BUCKET", full)
    rng = random.Random(distance)
    prints = {0, -1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(9):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(distance + 2)))   # chains
            prints.add(centre - (1 << 64) if centre >> 63 else centre)
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= distance
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    rows = [(r[0], r[1]) for r in links.collect()]
    assert all(near(a, b) for a, b in rows)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == _groups(sorted(prints), near)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(8)
    for n in (0, 1, 2, 3, 4, 200):
        text = _text(rng, n).upper().encode()
        words = text.lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_take_the_smallest_id_and_keep_all_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(9, long), (5, long), (7, long.upper()), (5, long), (3, None), (2, ""), (1, "other text here"), (None, long)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, component_id string")
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect())
    assert found == [(-1, 5), (1, 1), (2, 2), (3, 2), (5, 5), (5, 5), (7, 5), (9, 5)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_null(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (5, long), (None, long), (9, long), (None, "only null ids"), (None, "only null ids"), (None, "another text"),
            (5, "an id of another group"), (7, "last one")]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect()) == [
        (-1, "another text"), (-1, "only null ids"), (5, "an id of another group"), (5, long), (7, "last one")]


def test_components_of_a_long_chain_and_a_wide_star(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, n) for n in range(1000, 1300)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 181)} | {n: 7 for n in [7, *range(1000, 1300)]}


@pytest.mark.parametrize("bits, broadcast", [(1 << 24, 16 << 20), (8, 0)])
def test_contamination_equals_a_plain_search(spark, monkeypatch, bits, broadcast):
    """Also with a bitmap of 8 bits, which lets nearly every window into the join, and a shuffled join."""
    monkeypatch.setattr(contamination, "BITMAP_BITS", bits)
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast)
    rng = random.Random(3)
    items = [(n, _text(rng, size, 6)) for n, size in enumerate([1, 2, 5, 12, 13, 14, 40, 40])]
    items += [(20, None), (21, " .,- "), (22, items[6][1])]
    texts = [_text(rng, rng.randrange(60), 30) + rng.choice(items[:8])[1].upper() + "," + _text(rng, rng.randrange(200), 30)
             for _ in range(40)]
    texts += [None, "", items[0][1], "é-é"]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.find_contamination(docs, benchmark, keep=["items", "doc_id"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, names = find(texts[row["document"]["doc_id"]]), set(), set()
        for i in range(len(words)):
            for n in range(1, 14):
                if i + n <= len(words) and (found := windows.get(tuple(words[i:i + n]))):
                    names |= found
                    hit |= set(range(i, i + n))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
