"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is counted over toxic and one over ordinary labelled documents.
Both discount the words they have seen and hand the rest to the same backoff:
how many different words precede a word anywhere in the corpus.  A word that
is rare in both classes therefore weighs the same in both, and where the
classes differ by less than a fixed margin, as common words of one language
or topic do, both take the shared estimate.  A document's score is the
logistic of its mean log-likelihood difference per word.

All counts are exact and kept in tables with one row per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.samples import in_fold
from starloom.llm.tables import SCHEMA, emit, gather
from starloom.llm.weights import HELD_KEYS, Weights, count_keys
from starloom.llm.words import Memo, append_columns, combine, text_slices, word_hashes
from starloom.session import new_run_dir

DISCOUNT = 1.0
# smaller differences come from topic and chance, and drown the others when they count
MARGIN = 1.6
FILTER_BITS = 1 << 26
# word pairs that a task unites at once, about
PART_PAIRS = 1 << 21
EDGE = b".,;:!?*$%&#|\"'()[]<>"


def _plain_hash(word: bytes) -> int:
    """Hash of a word without the signs around it, in lower case."""
    return xxhash.xxh64_intdigest(word.strip(EDGE).lower() or word)


def _reader() -> Callable[[bytes], np.ndarray]:
    memo = Memo(_plain_hash)
    return lambda text: word_hashes(memo, text.split())


def _distinct_reader() -> Callable[[bytes], np.ndarray]:
    words = _reader()
    return lambda text: np.unique(words(text))


@dataclass
class Model:
    """Log-likelihood differences of single words (toxic minus ordinary), and what turns their mean into a score."""

    weights: Weights
    scale: float = 0.0
    shift: float = 0.0


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for every ``key``, in a table of fixed size that can let other keys through but holds none back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 64, np.uint64)
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            np.bitwise_or.at(bits, *_bit(keys))
        yield from emit({"bits": bits.view(np.int64)})

    return gather(keys.select("key").mapInArrow(run, SCHEMA), {"bits": FILTER_BITS // 64}, np.bitwise_or)["bits"].view(np.uint64)


def _bit(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and value of each key's bit."""
    return (keys % np.uint64(FILTER_BITS)) >> np.uint64(6), np.uint64(1) << (keys & np.uint64(63))


def count_contexts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``wanted`` word (key) how many different words come before it anywhere in ``docs``.

    Pairs are dealt by their own hash, so a frequent word's are spread over
    tasks, and travel as bytes, many to a row.
    """
    # a word takes six bytes or so
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // (6 * PART_PAIRS) + 1
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = _reader(), [], 0
        for _, texts in text_slices(batches):
            for text in texts:
                held.append(words(text))
                size += len(held[-1])
            if size > HELD_KEYS:
                yield from pairs(held)
                held, size = [], 0
        yield from pairs(held)

    def pairs(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        before, after = (np.concatenate([none, *(words[part] for words in held)]) for part in (slice(-1), slice(1, None)))
        place, value = _bit(after)
        asked = (bits.value[place] & value) != 0
        before, after = before[asked], after[asked]
        pair, first = np.unique(combine(before, after), return_index=True)
        part = pair % np.uint64(parts)
        order = first[np.lexsort((after[first], part))]
        ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))
        for number, end in enumerate(ends):
            rows = order[ends[number - 1] if number else 0 : end]
            if len(rows):
                words, often = np.unique(after[rows], return_counts=True)
                packed = [words.tobytes(), often.astype(np.uint32).tobytes(), before[rows].tobytes()]
                columns = [pa.array([number], pa.int64()), *[pa.array([data]) for data in packed]]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "words", "often", "before"])

    def unite(rows: pa.Table) -> pa.Table:
        words, often, before = (
            np.concatenate([np.frombuffer(data.as_py(), kind) for data in rows[name]])
            for name, kind in (("words", np.uint64), ("often", np.uint32), ("before", np.uint64))
        )
        after = np.repeat(words, often)
        keys, contexts = np.unique(after[np.unique(combine(before, after), return_index=True)[1]], return_counts=True)
        return pa.table({"key": keys.view(np.int64), "contexts": contexts})

    found = docs.select("text").mapInArrow(run, "part bigint, words binary, often binary, before binary")
    found = found.groupBy("part").applyInArrow(unite, "key bigint, contexts bigint").join(wanted.select("key"), "key", "left_semi")
    return found.groupBy("key").agg(F.sum("contexts").alias("contexts"))


def fit(docs: DataFrame, sample: DataFrame) -> Model:
    """Fit on ``sample`` (doc_id, text, label) with preceding-word counts from all of ``docs``.

    Scale and shift come from the sampled documents, each scored without its
    own counts.  Without labelled rows of both classes every score is 0.5.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "toxicity")
    # documents of each class that hold a word; repeats inside a document count once
    seen = [
        count_keys(sample.where(F.col("label") == c), _distinct_reader).select(
            "key", *[(F.col("n") if c == k else F.lit(0)).cast("bigint").alias(f"seen{k}") for k in (0, 1)]
        )
        for c in (0, 1)
    ]
    seen[0].unionByName(seen[1]).groupBy("key").agg(F.sum("seen0").alias("seen0"), F.sum("seen1").alias("seen1")).write.parquet(
        f"{path}/seen"
    )
    counts = spark.read.parquet(f"{path}/seen")
    # a word within the discount in both classes makes no difference
    known = counts.where((F.col("seen0") > DISCOUNT) | (F.col("seen1") > DISCOUNT))
    count_contexts(docs, known).write.parquet(f"{path}/contexts")
    contexts = spark.read.parquet(f"{path}/contexts")
    pairs = contexts.agg(F.sum("contexts")).first()[0] or 1
    sums = counts.agg(F.sum("seen0"), F.sum("seen1"), F.count_if(F.col("seen0") > 0), F.count_if(F.col("seen1") > 0)).first()
    totals = [float(max(n or 0, 1)) for n in sums[:2]]
    spared = DISCOUNT * (sums[2] + sums[3]) / sum(totals)
    shared = F.coalesce("contexts", F.lit(0)) * (spared / pairs) + DISCOUNT / min(totals)

    def gap(counted_in: int | None = None) -> Column:
        """The difference; ``counted_in`` names the class from which one document is taken out first."""
        ordinary, toxic = (
            F.greatest(F.col(f"seen{c}") - DISCOUNT - int(c == counted_in), F.lit(0.0)) / totals[c] + shared for c in (0, 1)
        )
        found = F.log(toxic / ordinary)
        return F.when(F.abs(found) < MARGIN, 0.0).otherwise(found)

    known.join(contexts, "key", "left").select(
        "key", (F.col("seen0") + F.col("seen1")).alias("often"),
        gap().alias("difference"), gap(0).alias("without0"), gap(1).alias("without1"),
    ).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    left_out = _differences(sample, Weights(words, ["without0", "without1"]), ["label"])
    own = F.round(F.when(F.col("label") == 0, F.col("without0")).otherwise(F.col("without1")), 4)
    gaps = left_out.groupBy("label", own.alias("gap")).count().toPandas()
    scale, shift = _calibrate(*(gaps[name].to_numpy(np.float64) for name in ("gap", "label", "count")))
    return Model(Weights(words, ["difference"]), scale, shift)


def _differences(docs: DataFrame, weights: Weights, keep: list[str], key: str = "doc_id") -> DataFrame:
    """Columns ``keep`` and the mean of each weight over a document's words; 0 without words."""
    head, names = weights.head, weights.names

    def start():
        words = _reader()

        def work(texts: list[bytes]) -> dict[str, list]:
            found = [words(text) for text in texts]
            sums = np.array([head.value.split(keys)[0] for keys in found]).reshape(len(texts), len(names))
            return {"_n": [max(len(keys), 1) for keys in found]} | {name: sums[:, i] for i, name in enumerate(names)}

        return work

    schema = ", ".join(["_n bigint", *(f"{name} double" for name in names)])
    measured = append_columns(docs.withColumn("_row", F.xxhash64(key, "text")), start, schema, [*keep, "_row"])
    whole = weights.add_rare(measured, docs, _reader, key)
    return whole.withColumns({name: F.col(name) / F.col("_n") for name in names}).drop("_n")


def _calibrate(gap: np.ndarray, label: np.ndarray, often: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift by Newton steps of a lightly penalised logistic regression; each row counts ``often`` times."""
    if len(set(label.tolist())) < 2:
        return 0.0, 0.0
    unit = float(np.sqrt(np.cov(gap, fweights=often.astype(np.int64), ddof=0))) or 1.0
    inputs, weights = np.column_stack([gap / unit, np.ones(len(gap))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (often * (p - label)) + 0.01 * weights
        weights -= np.linalg.solve((inputs * (often * p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2), slope)
    return float(weights[0] / unit), float(weights[1])


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``difference`` (toxic minus ordinary log-likelihood per word) and ``score`` (0 to 1).

    Null and empty texts have a difference of 0 and take the score of that;
    repeated rows score alike.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("difference", "score")]
    power = F.greatest(F.least(F.col("difference") * model.scale + model.shift, F.lit(30.0)), F.lit(-30.0))
    return _differences(docs, model.weights, kept).withColumn("score", 1 / (1 + F.exp(-power)))


def held_out(key: str = "doc_id"):
    """Rows whose labels are never learned from: one fold in five by the key's crc32."""
    return in_fold(key, 5, 0)
