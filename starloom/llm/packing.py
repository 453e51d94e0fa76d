"""Packing documents into fixed-length token sequences with a controlled mixture.

Every source is a queue of tokens.  In each round, as long as one sequence,
a queue is credited its target share and serves whole portions from its credit;
what is left stays as its deficit for later rounds (deficit round-robin).  A
queue's credit at any round is a closed formula of the round number, so a task
knows the deficits that earlier rounds left, in any partition, without
replaying them.  The served portions form one stream, cut into sequences.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import Pieces
from starloom.llm.words import append_columns
from starloom.session import new_run_dir

QUEUES = 64
RUNS = 256
PORTION = 256


class Schedule:
    """Which tokens of each queue are served in which round, in whole numbers.

    ``sizes`` are the queues' tokens and ``shares`` their target weights.  A
    queue that runs dry leaves its credit to the others, in proportion.
    """

    def __init__(self, sizes: list[int], shares: list[int], length: int, portion: int = PORTION):
        self.sizes, self.shares, self.length, self.portion = sizes, shares, length, portion
        # (first round, credit by then, weight of the queues still filled)
        self.phases: list[tuple[int, list[int], int]] = []
        first, credit = 0, [0] * len(sizes)
        while filled := [q for q, size in enumerate(sizes) if credit[q] < size]:
            weight = sum(shares[q] for q in filled)
            self.phases.append((first, credit, weight))
            rounds = min(-(-(sizes[q] - credit[q]) * weight // (length * shares[q])) for q in filled)
            credit = [
                min(sizes[q], credit[q] + rounds * length * shares[q] // weight) if q in filled else sizes[q]
                for q in range(len(sizes))
            ]
            first += rounds
        self.phases.append((first, credit, 1))
        self.before = lru_cache(4096)(self._before)

    def _served(self, at: int) -> list[int]:
        """Tokens every queue has served before round ``at``."""
        first, credit, weight = next(p for p in reversed(self.phases) if p[0] <= at)
        out = []
        for size, share, had in zip(self.sizes, self.shares, credit):
            now = had if had >= size else had + (at - first) * self.length * share // weight
            out.append(size if now >= size else now // self.portion * self.portion)
        return out

    def _before(self, at: int) -> tuple[list[int], list[int]]:
        """For round ``at``: tokens each queue served earlier, and where its part of the round starts in the stream."""
        served, after = self._served(at), self._served(at + 1)
        starts, position = [], sum(served)
        for had, has in zip(served, after):
            starts.append(position)
            position += has - had
        return served, starts

    def _round(self, queue: int, end: int) -> int:
        """The round that serves the portion of ``queue`` that ends at ``end``."""
        for (first, credit, weight), (_, later, _) in zip(self.phases, self.phases[1:]):
            if later[queue] >= end:
                return first + max(-(-(end - credit[queue]) * weight // (self.length * self.shares[queue])), 1) - 1
        raise ValueError("beyond the queue's tokens")

    def pieces(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Cut tokens ``start`` to ``stop`` of a queue: (offset from ``start``, length, position in the stream)."""
        at = start
        while at < stop:
            number = self._round(queue, min((at // self.portion + 1) * self.portion, self.sizes[queue]))
            served, places = self.before(number)
            place = places[queue] + at - served[queue]
            end = min(stop, self.before(number + 1)[0][queue])
            while at < end:
                size = min(end - at, self.length - place % self.length)
                yield at - start, size, place
                at, place = at + size, place + size


@cache
def _codes(path: str) -> tuple[Pieces, str]:
    """Ids as bytes, two for each id where the vocabulary allows; kept for all tasks of a worker."""
    pieces = Pieces(path, lambda ids: array(kind, ids).tobytes())
    kind = "H" if pieces.tokenizer.get_vocab_size() <= 1 << 16 else "I"
    return pieces, kind


def _tokenize(docs: DataFrame, key: str, source: str, tokenizer: str, end_id: int) -> DataFrame:
    def start():
        coded, kind = _codes(tokenizer)
        end = array(kind, [end_id]).tobytes()

        def work(texts: list[bytes]) -> dict[str, list]:
            ids = [b"".join(map(coded.__getitem__, text.split())) + end for text in texts]
            return {"ids": ids, "width": [len(end)] * len(ids), "tokens": [len(found) // len(end) for found in ids]}

        return work

    named = docs.select(F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), "text")
    return append_columns(named, start, "ids binary, width int, tokens bigint", ["key", "source"])


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    source: str = "source",
    shares: dict[str, int] | None = None,
) -> DataFrame:
    """One row per piece: key, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document is its token ids and then ``end_id``; a null text is only
    that.  ``shares`` gives sources their weight in every sequence, whole
    numbers from 1 (those not named: 1); by default each source has the share
    it has of all tokens, so all queues last to the end.  Only the last
    sequence can be short.  Every source in ``shares`` has a queue of its own,
    and so have the largest others; the rest share one, in random order.
    Repeated rows are packed each on its own.
    """
    if any(share < 1 for share in (shares or {}).values()):
        raise ValueError("a source's share must be 1 or more")
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")
    tokenized = _tokenize(docs, key, source, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id())
    tokenized.write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(RUNS)))

    sums = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    asked = list(shares or {})
    order = [F.col("source").isin(asked).desc(), F.desc("tokens"), "source"]
    named = [r["source"] for r in sums.orderBy(*order).limit(max(QUEUES - 1, len(asked))).collect()]
    queue = F.lit(len(named))
    for number, name in enumerate(named):
        queue = F.when(F.col("source") == name, number).otherwise(queue)
    narrow = rows.select("row", "tokens", queue.alias("queue"), "run")

    # a row for each queue and run
    runs = narrow.groupBy("queue", "run").agg(F.sum("tokens").alias("n"))
    sizes = [0] * (len(named) + 1)
    for found in runs.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        sizes[found["queue"]] = found["n"]
    weights = [max(size, 1) for size in sizes] if shares is None else [shares.get(name, 1) for name in [*named, None]]
    schedule = (sizes, weights, length)

    earlier = Window.partitionBy("queue").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    first = runs.select("queue", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("queue", "run").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        narrow.withColumn("before", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .join(F.broadcast(first), ["queue", "run"])
        .select("row", "run", "queue", (F.col("first") + F.col("before")).alias("at"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = Schedule(*schedule)
        for batch in batches:
            index, out = [], [[] for _ in range(6)]
            for row, (line, at, ids, width, tokens) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                whole = np.frombuffer(ids, f"<u{width}").astype("<u4")
                for start, size, place in plan.pieces(line, at, at + tokens):
                    code = zlib.crc32(whole[start : start + size])
                    index.append(row)
                    for held, value in zip(out, (start, size, code, tokens, place // length, place % length)):
                        held.append(value)
            columns = [batch.column(0).take(pa.array(index, pa.int64())), *(pa.array(c, pa.int64()) for c in out)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", *(f"`{name}` bigint" for name in names[1:])])
    # sorted by run, neighbours are cut in the same rounds, whichever their queue
    return rows.join(starts, ["run", "row"]).select("key", "queue", "at", "ids", "width", "tokens").mapInArrow(cut, schema)
