"""Quality rules: plain text measures, then how much a text reads like trusted text.

Every document gets the log-likelihood ratio of its word unigrams and bigrams
between two multinomials, one counted over trusted documents and one over the
whole corpus, divided by the number of n-grams.  Texts below a fixed threshold
are rejected, so the same text always gets the same verdict.  The counts are
kept in a table with one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.weights import Weights, count_keys
from starloom.llm.words import append_columns, combine, hash_memo, windows, word_hashes
from starloom.session import new_run_dir

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "likeness double, base_failed boolean"
)


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules: least words, greatest percentage of repeated words, least likeness."""

    least_words: int = 10
    most_repeated_percent: int = 20
    least_likeness: float = -0.3


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all word unigrams and bigrams."""
    return np.concatenate([hashes, combine(hashes[:-1], hashes[1:])])


def _reader() -> Callable[[bytes], np.ndarray]:
    memo = hash_memo()
    return lambda text: _grams(word_hashes(memo, text.split()))


def fit_likeness(docs: DataFrame, trusted: DataFrame, prior: float = 1.0) -> Weights:
    """Log ratio of trusted to corpus probability for every n-gram.

    ``docs`` and ``trusted``, the target texts, are counted whole.  ``prior``
    is added to the observed and to the expected count, so n-grams too rare
    to judge weigh little.  Without any text all ratios are 0.
    """
    path, none = new_run_dir(docs.sparkSession, "likeness"), F.lit(0).cast("bigint")
    corpus = count_keys(docs, _reader).select("key", F.col("n").alias("often"), none.alias("target"))
    target = count_keys(trusted, _reader).select("key", none.alias("often"), F.col("n").alias("target"))
    counts = corpus.unionByName(target).groupBy("key").agg(F.sum("often").alias("often"), F.sum("target").alias("target"))
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    sums = counts.agg(F.sum("target"), F.sum("often")).first()
    expected = F.col("often") * ((sums[0] or 0) / max(sums[1] or 0, 1))
    ratio = F.log((F.col("target") + prior) / (expected + prior))
    return Weights(counts.select("key", F.greatest("often", F.lit(1)).alias("often"), ratio.alias("likeness")), ["likeness"])


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside any window of ``size`` words that occurs at least twice."""
    found = windows(hashes, size)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if not same.any():
        return 0
    edge = np.zeros(len(hashes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge[starts] += 1
    edge[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def apply_rules(
    docs: DataFrame, ratios: Weights, limits: Limits = Limits(), keep: list[str] | None = None, key: str = "doc_id"
) -> DataFrame:
    """Measure and judge every document.

    Words are runs of anything but ASCII white space.  Null and empty texts
    have no words and fail the base rules; their likeness is 0.  Repeated
    rows are judged alike, row by row.
    """
    common = ratios.head

    def start():
        memo, head = hash_memo(), common.value

        def work(texts: list[bytes]) -> dict[str, list]:
            out: dict[str, list] = {name.split()[0]: [] for name in SCHEMA.split(", ")}
            for text in texts:
                words = text.split()
                hashes = word_hashes(memo, words)
                lines = [line for line in text.split(b"\n") if line.strip()]
                repeated = repeated_words(hashes)
                likeness = float(head.split(_grams(hashes))[0][0])
                failed = (
                    len(words) < limits.least_words or 100 * repeated > limits.most_repeated_percent * len(words)
                )
                out["n_words"].append(len(words))
                out["word_chars"].append(len(b"".join(words).decode("utf-8", "replace")))
                out["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
                out["n_dup_lines"].append(len(lines) - len(set(lines)))
                out["n_repeat_words"].append(repeated)
                out["likeness"].append(likeness)
                out["base_failed"].append(failed)
            return out

        return work

    added = {*(name.split()[0] for name in SCHEMA.split(", ")), "kept"}
    columns = [c for c in (docs.columns if keep is None else keep) if c not in added]
    measured = append_columns(docs.withColumn("_row", F.xxhash64(key, "text")), start, SCHEMA, [*columns, "_row"])
    # n words have n unigrams and n - 1 bigrams
    mean = F.col("likeness") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return ratios.add_rare(measured, docs, _reader, key).withColumn("likeness", mean).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= limits.least_likeness)
    )
