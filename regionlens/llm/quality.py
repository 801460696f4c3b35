"""A byte-level convolutional network that scores whole texts for quality.

Learned filters run over every byte position. Their responses are max-pooled
in overlapping chunks that cover the text; the mean, least and largest
response over the chunks go through one hidden layer into a probability. The
network is plain numpy: it is trained on the driver from a bounded sample and
applied inside the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.llm.documents import with_text_results
from regionlens.llm.textscan import text_buffer

WIDTH = 5           # bytes that a filter sees
FILTERS = 32
HIDDEN = 32
STEP = 256          # chunks are two steps long and start at every step
_ROWS = 64          # steps convolved at once, so that they fit the processor's cache


def _steps(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of STEP bytes, and each text's first row.

    Zeros stand before each text, so that no filter sees two texts at once.
    """
    lengths = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-(lengths + WIDTH - 1) // STEP))])
    out = np.zeros(first[-1] * STEP + WIDTH - 1, np.uint8)
    out[np.arange(len(buf)) + np.repeat(first[:-1] * STEP + WIDTH - 1 - offsets[:-1], lengths)] = buf
    return out, first


@dataclass
class QualityNetwork:
    """Weights: filter responses by place and byte, then two dense layers."""

    filters: np.ndarray     # WIDTH x 256 x FILTERS; byte 0 is padding and has no response
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> QualityNetwork:
        filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        filters[:, 0] = 0
        return cls(filters, np.zeros(FILTERS, np.float32),
                   rng.normal(0, (3 * FILTERS) ** -0.5, (3 * FILTERS, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
                   rng.normal(0, HIDDEN ** -0.5, HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def respond(self, steps: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest response of each filter in each step, and where it is."""
        n = len(steps) // STEP
        best, at = np.empty((n, FILTERS), np.float32), np.empty((n, FILTERS), np.int64) if places else None
        for i in range(0, n, _ROWS):
            j = min(n, i + _ROWS)
            total = np.take(self.filters[0], steps[i * STEP:j * STEP], axis=0)
            for k in range(1, WIDTH):
                total += np.take(self.filters[k], steps[i * STEP + k:j * STEP + k], axis=0)
            total = total.reshape(j - i, STEP, FILTERS)
            if places:
                at[i:j] = total.argmax(axis=1)
            best[i:j] = total.max(axis=1)
        return np.maximum(best + self.bias, 0), at

    @staticmethod
    def pool(best: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean, least and largest chunk response of each text."""
        chunks = best.copy()
        joined = np.ones(len(best), bool)
        joined[first[1:] - 1] = False
        at = np.flatnonzero(joined)
        chunks[at] = np.maximum(best[at], best[at + 1])
        counts = np.diff(first)[:, None]
        starts = first[:-1]
        return np.concatenate([np.add.reduceat(chunks, starts) / counts, np.minimum.reduceat(chunks, starts),
                               np.maximum.reduceat(chunks, starts)], axis=1)

    def scores(self, buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text."""
        steps, first = _steps(buf, offsets)
        pooled = self.pool(self.respond(steps)[0], first)
        z = np.maximum(pooled @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def gradients(self, buf: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        steps, first = _steps(buf, offsets)
        best, at = self.respond(steps, places=True)
        pooled = self.pool(best, first)
        middle = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        z = middle @ self.out + self.out_bias
        dz = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)).astype(np.float32)
        dmiddle = np.outer(dz, self.out) * (middle > 0)
        dmean, dleast, dmost = np.split(dmiddle @ self.hidden.T, 3, axis=1)
        dbest = np.zeros_like(best)
        columns = np.arange(FILTERS)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            # A chunk passes its gradient on to the step that holds its largest response.
            after = np.minimum(np.arange(a, b) + 1, b - 1)[:, None]
            source = np.where(best[after[:, 0]] > best[a:b], after, np.arange(a, b)[:, None])
            chunks = best[source, columns]
            grad = np.repeat(dmean[i:i + 1] / (b - a), b - a, axis=0)
            grad[chunks.argmin(axis=0), columns] += dleast[i]
            grad[chunks.argmax(axis=0), columns] += dmost[i]
            np.add.at(dbest, (source, columns), grad)
        dbest *= best > 0
        dfilters = np.zeros_like(self.filters)
        place = np.arange(len(best))[:, None] * STEP + at
        for k in range(WIDTH):
            np.add.at(dfilters[k], (steps[place + k], columns), dbest)
        dfilters[:, 0] = 0
        return [dfilters, dbest.sum(axis=0), pooled.T @ dmiddle, dmiddle.sum(axis=0), middle.T @ dz, dz.sum(keepdims=True)]


def train(texts: Sequence[str | None], labels: Sequence[int], steps: int = 1250, batch: int = 32, rate: float = 0.004,
          seed: int = 5) -> QualityNetwork:
    """Fit a network in `steps` steps of Adam; the same texts in the same order give the same network.

    Without texts the network stays as it starts.
    """
    rng = np.random.default_rng(seed)
    network = QualityNetwork.new(rng)
    weights = list(vars(network).values())
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    buf, offsets = text_buffer(pa.array(texts, pa.string()))
    target, turn = np.array(labels, np.float32), 0
    while len(target) and turn < steps:
        order = rng.permutation(len(target))
        for i in range(0, min(len(order), (steps - turn) * batch), batch):
            some = order[i:i + batch]
            part = np.concatenate([buf[offsets[t]:offsets[t + 1]] for t in some])
            ends = np.concatenate([[0], np.cumsum(np.diff(offsets)[some])])
            turn += 1
            pace = rate * (1 - (turn - 1) / steps)
            for w, (m, v), g in zip(weights, moments, network.gradients(part, ends, target[some])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str | None], list[int]]:
    """Whole texts and quality of up to `rows` labelled documents of any length, chosen by a hash of doc_id.

    The driver holds these texts; give fewer rows where documents are very long.
    """
    some = labels.where("doc_id is not null and quality in (0, 1)") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "quality").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "quality") \
        .toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return found["text"].to_pylist(), found["quality"].to_pylist()


def score_quality(docs: DataFrame, network: QualityNetwork, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`document` (a struct of the columns in `keep`) and score (0 to 1) of every row.

    Only the text is looked at, and all of it; a null text scores as an empty one.
    """
    def compute(buf, offsets):
        return {"score": pa.array(network.scores(buf, offsets))}

    return with_text_results(docs, keep, "score double", compute)
