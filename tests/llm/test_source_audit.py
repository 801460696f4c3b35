"""The source audit against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from regionlens.llm.source_audit import audit_sources, skyband


def _plain_audit(rows, min_documents, top):
    texts, groups = defaultdict(list), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())
        terms = [bytes(b + 32 if 65 <= b <= 90 else b for b in t).decode() for t in terms]
        texts[lang or ""].append(terms)
        groups[lang or "", source or ""].update(terms)
    found = set()
    for lang in texts:
        used = Counter(t for terms in texts[lang] for t in set(terms))
        kept = [t for t in used if used[t] >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(Counter(t for terms in texts[lang] for t in terms))
        sources = {s: shares(c) for (name, s), c in groups.items() if name == lang}
        for source, own in sources.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), name) for name, other in sources.items() if name != source]
            terms = [(own[t] - whole[t], t) for t in kept if groups[lang, source][t] and own[t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                    found.add((lang, source, part, item, value, rank))
    return found


def test_audit_equals_a_plain_count(spark):
    """Made-up documents: few words, so that ties are common; some sources use none that are kept."""
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "été", "x", "BETA", "日本", *("w" + chr(97 + i) for i in range(25))]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", None, "d"]), " ".join(rng.choices(vocabulary, k=rng.randrange(12))))
            for _ in range(400)]
    rows += [("en", "lone", None), ("en", "rare", "unseen1only"), ("de", "a", "zu wenig"), ("de", "b", ""), ("it", "a", "solo"),
             ("en", "a", "alpha " * 5000)]
    docs = spark.createDataFrame(rows + rows[:3], "lang string, source string, text string") \
        .selectExpr("*", "1 as value", "'x' as item").repartition(5)
    found = [tuple(r) for r in audit_sources(docs, min_documents=20, top_terms=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain_audit(rows + rows[:3], 20, 4)
    assert audit_sources(docs.limit(0)).count() == 0


def test_a_skyband_keeps_what_fewer_than_k_others_dominate():
    rng = np.random.default_rng(1)
    for n, k in ((1, 1), (40, 3), (900, 5), (900, 1)):
        count, lang_count = rng.integers(1, 30, n), rng.integers(1, 30, n)
        terms = [f"{x:03}é" for x in rng.permutation(n)]
        want = [i for i in range(n) if sum(
            count[j] >= count[i] and lang_count[j] <= lang_count[i] and terms[j] < terms[i] for j in range(n)) < k]
        assert sorted(skyband(count, lang_count, pa.array(terms), k)) == want
