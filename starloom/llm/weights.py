"""Weights of text keys from tables that grow with the corpus.

A table has one row per key.  Its most frequent keys are broadcast, up to a
fixed number, so no common key is ever shuffled; the documents' other keys
find their weights in a join.  The result does not depend on where the two
parts meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import text_slices

BROADCAST_KEYS = 1 << 20
HELD_KEYS = 1 << 22


def distinct_rows(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several arrays as 64-bit signed integers, and how often each occurs."""
    keys, often = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    return keys.view(np.int64), often


def count_keys(docs: DataFrame, start: Callable[[], Callable[[bytes], np.ndarray]]) -> DataFrame:
    """Partial counts (key, n) of the keys that ``start``'s function finds in every text.

    A key may have several rows; their sum is its count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, held, size = start(), [], 0
        for _, texts in text_slices(batches):
            held += map(keys_of, texts)
            size += sum(map(len, held[-len(texts) :]))
            if size > HELD_KEYS:
                yield from batch(held)
                held, size = [], 0
        yield from batch(held)

    def batch(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, often = distinct_rows(held)
        for at in range(0, len(keys), 1 << 16):
            yield pa.record_batch({"key": keys[at : at + (1 << 16)], "n": often[at : at + (1 << 16)]})

    return docs.select("text").mapInArrow(run, "key bigint, n bigint")


@dataclass
class Head:
    """The broadcast part: sorted keys and one row of values for each weight."""

    keys: np.ndarray
    values: np.ndarray

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of each weight over the keys held here, and the other keys."""
        if not len(self.keys):
            return np.zeros(len(self.values)), keys
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = self.keys[at] == keys
        return self.values[:, at[here]].sum(axis=1), keys[~here]


class Weights:
    """Columns ``names`` of ``table`` (key, often, ...), which is read more than once; unknown keys weigh 0."""

    def __init__(self, table: DataFrame, names: list[str], most: int = BROADCAST_KEYS):
        self.table, self.names = table, names
        level = F.floor(F.log2("often") * 8).cast("int")
        least, held = None, 0
        for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
            held += row["count"]
            if held > most:
                break
            least = row["level"]
        else:
            least = -1
        common = table.where(level >= least) if least is not None else table.limit(0)
        found = common.select("key", *names).toArrow()
        head = Head(found["key"].to_numpy().view(np.uint64), np.array([found[name].to_numpy() for name in names]))
        order = np.argsort(head.keys)
        self.head = table.sparkSession.sparkContext.broadcast(Head(head.keys[order], head.values[:, order]))
        self.rare = None if least == -1 else table.where(level < least) if least is not None else table

    def add_rare(
        self, measured: DataFrame, docs: DataFrame, start: Callable[[], Callable[[bytes], np.ndarray]], key: str
    ) -> DataFrame:
        """Add the weights of keys that are not broadcast to the sums in ``measured``.

        ``measured`` has a column for each weight and ``_row``, the hash of a document's ``key`` and text.
        """
        if self.rare is None:
            return measured.drop("_row")
        head = self.head

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys_of = start()
            for part, texts in text_slices(batches):
                rest = [head.value.split(keys_of(text))[1] for text in texts]
                rows = np.repeat(part.column(0).to_numpy(), [len(keys) for keys in rest])
                yield pa.record_batch({"_row": rows, "key": np.concatenate(rest).view(np.int64)})

        asked = docs.select(F.xxhash64(key, "text").alias("_row"), "text").mapInArrow(run, "_row bigint, key bigint")
        sums = asked.join(self.rare.select("key", *self.names), "key").groupBy("_row").agg(
            *[F.sum(name).alias(f"_{name}") for name in self.names]
        )
        # repeated rows share a hash, and so their sum
        copies = measured.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
        whole = measured.join(sums.join(copies, "_row"), "_row", "left")
        added = {n: F.col(n) + F.coalesce(F.col(f"_{n}") / F.col("_copies"), F.lit(0.0)) for n in self.names}
        return whole.withColumns(added).select(*[c for c in measured.columns if c != "_row"])
