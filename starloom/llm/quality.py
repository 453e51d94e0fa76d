"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is a sparse vector: its distinct words hashed to buckets, binned
measures of its structure, and its recorded length.  Every feature has a
weight and a short factor vector; a pair of features interacts through the
dot product of their factors.  The sum over all pairs comes from the square of
the summed factors minus the sum of their squares, so scoring is linear in
the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import in_fold
from starloom.llm.words import append_columns, hash_memo, word_hashes

WORDS = 1 << 17
BINS = 16
FACTORS = 8
MEASURES = 9
FEATURES = WORDS + BINS * MEASURES
LETTERS = bytes(range(65, 91))
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _structure(text: bytes, words: list[bytes], distinct: int, n_chars: int) -> list[int]:
    """Bins of structure and metadata, one feature each."""
    n, size = max(len(words), 1), max(len(text), 1)
    signs = size - len(text.translate(None, SIGNS))
    shares = (
        signs / n / 4,
        (size - len(text.translate(None, LETTERS))) / size,
        distinct / n,
        words.count(b"|") / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(text) / n / 16,
    )
    bins = [min(int(share * BINS), BINS - 1) for share in shares]
    bins += [min(int(np.log2(value + 1)), BINS - 1) for value in (len(words), text.count(b"\n"), n_chars / 16)]
    return [WORDS + BINS * i + b for i, b in enumerate(bins)]


def features(memo, text: bytes, n_chars: int | None) -> np.ndarray:
    """Feature numbers of one document: hashed distinct words, then one bin per measure."""
    words = text.split()
    found = np.unique((word_hashes(memo, words) % np.uint64(WORDS)).astype(np.int32))
    length = len(text) if n_chars is None or n_chars < 0 else n_chars
    return np.concatenate([found, np.array(_structure(text, words, len(found), length), np.int32)])


def _values(rows: list[np.ndarray]) -> np.ndarray:
    """Words share a total squared weight of 1; every bin weighs 1."""
    return np.concatenate(
        [np.where(r < WORDS, 1 / np.sqrt(max(len(r) - MEASURES, 1)), 1.0).astype(np.float32) for r in rows]
    )


@dataclass
class Model:
    """Intercept, feature weights and feature factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log-odds of good quality for each feature vector."""
        index, x = np.concatenate(rows), _values(rows)
        starts = np.cumsum([0, *(len(r) for r in rows[:-1])])
        terms = self.factors[index] * x[:, None]
        sums, squares = np.add.reduceat(terms, starts), np.add.reduceat(terms**2, starts)
        pairs = 0.5 * (sums**2 - squares).sum(1)
        return self.bias + np.add.reduceat(self.weights[index] * x, starts) + pairs


def fit(sample: DataFrame, steps: int = 500, rate: float = 0.1, batch: int = 128, seed: int = 7) -> Model:
    """Fit on a bounded sample with columns text, n_chars and label (1: good).

    AdaGrad on the logistic loss for about ``steps`` batches, on the driver:
    the sample's bound is the caller's.  An empty sample gives a score of 0.5 to everything.
    """

    def start():
        memo = hash_memo()
        return lambda texts, sizes: {"features": [features(memo, text, n) for text, n in zip(texts, sizes)]}

    rows = append_columns(sample, start, "features array<int>", ["label"], beside="n_chars").toPandas()
    rows = rows.iloc[np.lexsort((rows["features"].map(len), rows["features"].map(lambda r: int(np.sum(r)))))]
    draw = np.random.default_rng(seed)
    model = Model(0.0, np.zeros(FEATURES, np.float32), draw.normal(0, 0.01, (FEATURES, FACTORS)).astype(np.float32))
    found, label = [np.asarray(r, np.int32) for r in rows["features"]], rows["label"].to_numpy(np.float32)
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, FACTORS), 1e-2, np.float32), 1e-2
    for _ in range(-(-steps * batch // len(found)) if found else 0):
        order = draw.permutation(len(found))
        for at in range(0, len(order), batch):
            part = [found[i] for i in order[at : at + batch]]
            error = 1 / (1 + np.exp(-np.clip(model.logits(part), -30, 30))) - label[order[at : at + batch]]
            index, x = np.concatenate(part), _values(part)
            lengths = [len(r) for r in part]
            terms = model.factors[index] * x[:, None]
            sums = np.repeat(np.add.reduceat(terms, np.cumsum([0, *lengths[:-1]])), lengths, axis=0)
            push = np.repeat(error / len(part), lengths).astype(np.float32) * x
            touched, place = np.unique(index, return_inverse=True)
            grad_w = np.bincount(place, push).astype(np.float32)
            by_factor = push[:, None] * (sums - terms)
            grad_v = np.column_stack([np.bincount(place, column) for column in by_factor.T]).astype(np.float32)
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            seen_b += float(error.mean()) ** 2
            model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= rate * 0.2 * grad_v / np.sqrt(seen_v[touched])
            model.bias -= rate * float(error.mean()) / seen_b**0.5
    return model


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is of good quality.

    Null and empty texts are scored by their structure alone; repeated rows
    score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        memo, known = hash_memo(), shared.value

        def work(texts: list[bytes], sizes: list[int | None]) -> dict[str, np.ndarray]:
            logits = known.logits([features(memo, text, n) for text, n in zip(texts, sizes)])
            return {"score": 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))}

        return work

    return append_columns(docs, start, "score double", keep, beside="n_chars")


def held_out(key: str = "doc_id"):
    """Rows whose labels are never learned from: one fold in four by the key's crc32."""
    return in_fold(key, 4, 2)


def verdict(threshold: float = 0.7):
    """1 where the score reaches ``threshold``, else 0."""
    return (F.col("score") >= threshold).cast("int")
