"""Language of a text from rank-order profiles of its letter sequences.

A profile is a list of the most frequent sequences of one to three letters (a
blank stands for whatever separates words). Each language has one, counted
over all its documents. A document's own profile is compared to each: every
sequence adds the number of places it is off, or the length of a whole profile
if the language's profile lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlens.llm.documents import with_text_results
from regionlens.llm.textscan import text_buffer

PROFILE = 300               # sequences in a profile
UNKNOWN = "und"             # the language of texts without letters

_STEP = 1 << 20             # characters counted at once
_BLANK = 32

# Lower-case letter of each character up to U+FFFF; everything else is a blank.
_LETTERS = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) if c.isalpha() else _BLANK
                     for c in map(chr, range(1 << 16))], np.uint64)


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of one to three letters in `text`, as numbers in ascending order, and their counts.

    A text is counted in steps of bounded size, so its length does not matter.
    """
    found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.array([_BLANK], np.uint64)        # a blank stands before the text and after it
    for i in range(0, len(text), _STEP):
        codes = np.frombuffer(text[i:i + _STEP].encode("utf-32-le", "replace"), np.uint32)
        end = [_BLANK] if i + _STEP >= len(text) else []
        codes = np.concatenate([last, _LETTERS[np.minimum(codes, 0xFFFF)], np.array(end, np.uint64)])
        codes = codes[np.append(True, (codes[1:] != _BLANK) | (codes[:-1] != _BLANK))]
        new = len(last)                         # the letters before belong to the step before
        two = codes[:-1] | codes[1:] << np.uint64(16)
        three = two[:-1] | codes[2:] << np.uint64(32)
        one = codes[new:]
        step = np.concatenate([one[one != _BLANK], two[new - 1:], three[max(0, new - 2):]])
        keys, n = np.unique(step, return_counts=True)
        if len(found):
            keys, at = np.unique(np.concatenate([found, keys]), return_inverse=True)
            n = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
        found, counts, last = keys, n, codes[-2:]
    return found, counts


def _count_by_language(batches):
    """Rows (lang, sequence, count) of all texts of a task."""
    held = {}
    for batch in batches:
        buf, offsets = text_buffer(batch.column("text"))
        for lang, a, b in zip(batch.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
            held.setdefault(lang, []).append(sequences(buf[a:b].tobytes().decode("utf-8", "replace")))
        held = {lang: [_merge(parts)] for lang, parts in held.items()}
    for lang, [(found, counts)] in held.items():
        for i in range(0, len(found), 10_000):
            part = slice(i, i + 10_000)
            yield pa.record_batch({"lang": pa.array([lang] * len(found[part]), pa.string()),
                                   "sequence": found[part].astype(np.int64), "count": counts[part]})


def _merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([p[1] for p in parts]), len(found)).astype(np.int64)


@dataclass
class LanguageProfiles:
    """Places of the most frequent sequences of each language, in one table."""

    languages: list[str]
    sequences: np.ndarray       # all sequences of any profile, ascending
    places: np.ndarray          # languages x sequences; -1 where a profile lacks the sequence

    def compare(self, text: str) -> tuple[str, float]:
        """The nearest language (ties: the first in alphabetical order), and how near it is, from 0 to 1."""
        found, counts = sequences(text)
        if not self.languages or not (found < 1 << 16).any() and not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        own = found[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(self.sequences, own), len(self.sequences) - 1)
        places = np.where(self.sequences[at] == own, self.places[:, at], -1)
        distance = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE * len(own))


def learn_languages(docs: DataFrame) -> LanguageProfiles:
    """Profiles of all languages in the column lang, counted over every text of `docs`.

    Rows with a null lang or text teach nothing. Only the profiles, PROFILE rows
    for each language, reach the driver.
    """
    counted = docs.where("lang is not null and text is not null").select("lang", "text") \
        .mapInArrow(_count_by_language, "lang string, sequence long, count long") \
        .groupBy("lang", "sequence").agg(F.sum("count").alias("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "sequence")) - 1
    rows = counted.withColumn("place", place).where(F.col("place") < PROFILE).select("lang", "sequence", "place").toPandas()
    languages = sorted(rows["lang"].unique())
    known, at = np.unique(rows["sequence"].to_numpy(np.uint64), return_inverse=True)
    places = np.full((len(languages), len(known)), -1, np.int64)
    places[np.searchsorted(languages, rows["lang"].to_numpy(str)) if languages else at, at] = rows["place"]
    return LanguageProfiles(languages, known, places)


def predict_language(docs: DataFrame, profiles: LanguageProfiles, keep: list[str] | None = None) -> DataFrame:
    """The language of every whole text, from the text alone.

    Returns `document` (a struct of the columns in `keep`, doc_id by default),
    lang_pred and score (0 to 1: how well the text fits the language). Null and
    empty texts and those without a letter give `und` and 0, as does every text
    when nothing was learned. Equal texts get equal results.
    """
    def compute(buf, offsets):
        found = [profiles.compare(buf[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    return with_text_results(docs, keep or ["doc_id"], "lang_pred string, score double", compute)
