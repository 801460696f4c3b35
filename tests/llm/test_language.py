"""Letter sequences and language profiles. All texts are made up for the tests."""

import random
from collections import Counter

from regionlens.llm import language
from regionlens.llm.language import PROFILE, learn_languages, predict_language, sequences


def _plain_sequences(text):
    letters = " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split())
    letters = f" {letters} " if letters else " "
    return Counter(s for n in (1, 2, 3) for i in range(len(letters) - n + 1) if (s := letters[i:i + n]) != " ")


def _named(text):
    found, counts = sequences(text)
    return {"".join(chr(int(k) >> s & 0xFFFF) for s in (0, 16, 32) if int(k) >> s): int(n) for k, n in zip(found, counts)}


def test_sequences_equal_a_plain_count_at_any_step(monkeypatch):
    rng = random.Random(2)
    texts = ["", " ", "a", "Ab, c!", "日本 été\n\n x", *("".join(rng.choices("aB é.", k=40)) for _ in range(20))]
    for step in (1, 2, 3, 7, 1 << 20):
        monkeypatch.setattr(language, "_STEP", step)
        for text in texts:
            assert _named(text) == _plain_sequences(text)


def _word(rng, letters):
    return "".join(rng.choices(letters, k=rng.randrange(2, 7)))


def test_languages_are_told_apart_by_place_differences(spark):
    rng = random.Random(4)
    alphabets = {"xa": "aaabcdee", "xb": "eeebcdda", "xc": "дежзи"}
    texts = [(i, lang, " ".join(_word(rng, alphabets[lang]) for _ in range(60))) for i in range(150) for lang in alphabets]
    odd = [(900, None, "abc"), (901, "xa", None), (902, "xa", ""), (903, "xa", "12 — 3"), (904, "xb", "aab " * 400_000)]
    docs = spark.createDataFrame(texts + odd, "doc_id long, lang string, text string").selectExpr("*", "'x' as lang_pred")
    profiles = learn_languages(docs.where("doc_id % 2 = 0 and doc_id < 900"))
    assert profiles.languages == sorted(alphabets)
    rows = [r for r in predict_language(docs, profiles, ["doc_id", "lang", "text"]).collect()]
    assert len(rows) == len(docs.collect()) and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["document"]["doc_id"] % 2 and r["document"]["doc_id"] < 900]
    assert sum(r["lang_pred"] == r["document"]["lang"] for r in held_out) / len(held_out) > 0.98
    assert {r["document"]["doc_id"] for r in rows if r["lang_pred"] == "und"} == {901, 902, 903}

    # The distance, computed from plain lists.
    def profile(counts):
        return sorted(counts, key=lambda s: (-counts[s], [ord(c) for c in s[::-1].rjust(3, "\0")]))[:PROFILE]

    known = {}
    for lang in alphabets:
        known[lang] = profile(sum((_plain_sequences(t) for i, name, t in texts if name == lang and i % 2 == 0), Counter()))
    for r in held_out[:30]:
        own = profile(_plain_sequences(r["document"]["text"]))
        off = {lang: sum(abs(known[lang].index(s) - i) if s in known[lang] else PROFILE for i, s in enumerate(own)) for lang in known}
        assert r["lang_pred"] == min(off, key=lambda name: (off[name], name))
        assert abs(r["score"] - (1 - min(off.values()) / PROFILE / len(own))) < 1e-12


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert [tuple(r)[1:] for r in predict_language(docs, learn_languages(docs)).collect()] == [("und", 0.0)]
    assert predict_language(docs.limit(0), learn_languages(docs)).count() == 0
