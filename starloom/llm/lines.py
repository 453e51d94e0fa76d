"""Reversible line dedup: exact reference counts behind sharded cuckoo filters.

The store counts for every line key how many documents hold it.  Keys that
reach the limit are also in their shard's cuckoo filter.  Inserting and
deleting documents changes counts, and only keys that cross the limit touch a
filter, so a deleted document leaves no trace.  When texts are cleaned, the
filters let most lines pass without a look at the exact table; the lines they
stop are confirmed there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import append_columns, text_slices
from starloom.session import new_run_dir

SHARDS = 64
MOST_SLOTS = 1 << 17
HELD_KEYS = 200_000
SALTS = 16


class CuckooFilter:
    """16-bit fingerprints in buckets of four; supports deletion.

    A filter that is full answers "maybe" to everything from then on.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots
        self.mask = len(slots) // 4 - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """Room for ``keys`` entries and half as many again, up to ``MOST_SLOTS``."""
        return cls(np.zeros(min(max(8, 1 << int(keys * 1.5).bit_length()), MOST_SLOTS), np.uint16))

    @property
    def full(self) -> bool:
        return len(self.slots) == 0

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[1:3], "little") or 1
        place = int.from_bytes(key[3:7], "little") & self.mask
        return mark, place, self._other(place, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 >> 7 & self.mask)

    def __contains__(self, key: bytes) -> bool:
        if self.full:
            return True
        mark, one, two = self._places(key)
        return mark in self.slots[4 * one : 4 * one + 4] or mark in self.slots[4 * two : 4 * two + 4]

    def insert(self, key: bytes) -> None:
        """Add a key; entries in the way move to their other bucket."""
        if self.full:
            return
        mark, place, other = self._places(key)
        for step in range(500):
            for at in (place, other):
                bucket = self.slots[4 * at : 4 * at + 4]
                if not bucket.all():
                    bucket[int(np.argmin(bucket != 0))] = mark
                    return
            at = 4 * other + step % 4
            mark, self.slots[at] = int(self.slots[at]), mark
            place, other = other, self._other(other, mark)
        self.slots = self.slots[:0]

    def delete(self, key: bytes) -> None:
        """Remove a key that was inserted."""
        if self.full:
            return
        mark, one, two = self._places(key)
        for at in (one, two):
            found = np.flatnonzero(self.slots[4 * at : 4 * at + 4] == mark)
            if len(found):
                self.slots[4 * at + found[0]] = 0
                return


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Hash of a line stripped of ASCII white space, A-Z in lower case; none when shorter than ``least_chars``."""
    plain = line.strip().lower()
    if len(plain) < least_chars or (least_chars > 1 and len(plain.decode("utf-8", "replace")) < least_chars):
        return None
    return xxhash.xxh3_128_digest(plain)


def _keys(text: bytes, least_chars: int) -> set[bytes]:
    return {key for line in set(text.split(b"\n")) if (key := line_key(line, least_chars))}


class LineStore:
    """Line keys of a growing and shrinking set of documents.

    A line is dropped where its key is in at least ``min_docs`` of the stored
    documents and has at least ``least_chars`` characters.  Tables are written
    to the shared folder, a new version with every change.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, least_chars: int = 1):
        self.spark, self.min_docs, self.least_chars = spark, min_docs, least_chars
        self.path = new_run_dir(spark, "lines")
        self.version = 0
        self.counts = spark.createDataFrame([], "key binary, n bigint")
        self.filters = spark.createDataFrame([], "shard int, slots binary")

    def insert(self, docs: DataFrame) -> LineStore:
        """Count the documents' lines in; a line repeated inside a document counts once."""
        return self._change(docs, 1)

    def delete(self, docs: DataFrame) -> LineStore:
        """Take documents out that were inserted before."""
        return self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> LineStore:
        least, limit = self.least_chars, self.min_docs

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: Counter[bytes] = Counter()
            for _, texts in text_slices(batches):
                for text in texts:
                    held.update(_keys(text, least))
                if len(held) > HELD_KEYS:
                    yield counted(held)
                    held.clear()
            yield counted(held)

        def counted(held: Counter[bytes]) -> pa.RecordBatch:
            changes = pa.array([sign * n for n in held.values()], pa.int64())
            return pa.record_batch({"key": pa.array(list(held), pa.binary()), "change": changes})

        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters: dict[int, CuckooFilter] = {}
            for batch in batches:
                for shard, size, slots, key, added in zip(*(column.to_pylist() for column in batch.columns)):
                    if key is None:
                        filters[shard] = CuckooFilter(np.frombuffer(slots, np.uint16).copy())
                    elif shard not in filters:
                        filters[shard] = CuckooFilter.sized(size)
                    if key is not None:
                        filters[shard].insert(key) if added else filters[shard].delete(key)
            found = [f.slots.tobytes() for f in filters.values()]
            yield pa.record_batch({"shard": pa.array(list(filters), pa.int32()), "slots": pa.array(found, pa.binary())})

        self.version += 1
        path = f"{self.path}/{self.version}"
        changes = docs.select("text").mapInArrow(count, "key binary, change bigint")
        old = self.counts.select("key", F.col("n").alias("had"), F.lit(0).cast("bigint").alias("change"))
        new = changes.select("key", F.lit(0).cast("bigint").alias("had"), "change")
        merged = old.unionByName(new).groupBy("key").agg(F.sum("had").alias("had"), F.sum("change").alias("change"))
        merged.select("key", "had", (F.col("had") + F.col("change")).alias("n")).where("n > 0 or had > 0").write.parquet(
            f"{path}/counts"
        )
        table = self.spark.read.parquet(f"{path}/counts")
        shard = F.pmod(F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int"), F.lit(SHARDS))
        crossed = table.where((F.col("had") >= limit) != (F.col("n") >= limit)).select(
            shard.alias("shard"), "key", (F.col("n") >= limit).alias("added")
        )
        sizes = crossed.groupBy("shard").agg(F.count_if("added").cast("int").alias("size"))
        crossed = crossed.join(F.broadcast(sizes), "shard").select(
            "shard", "size", F.lit(None).cast("binary").alias("slots"), "key", "added"
        )
        kept = self.filters.select(
            "shard", F.lit(0).alias("size"), "slots", F.lit(None).cast("binary").alias("key"), F.lit(True).alias("added")
        )
        # a shard's filter comes first, then its changes
        kept.unionByName(crossed).repartition("shard").sortWithinPartitions(
            "shard", F.col("key").asc_nulls_first()
        ).mapInArrow(update, "shard int, slots binary").write.parquet(f"{path}/filters")
        self.counts, self.filters = table.where("n > 0").select("key", "n"), self.spark.read.parquet(f"{path}/filters")
        return self

    def clean(self, docs: DataFrame, key: str = "doc_id", spare_emptied: bool = False) -> DataFrame:
        """Drop the stored documents' frequent lines from ``docs``; the other lines stay, joined by line breaks.

        Returns all columns with the new ``text`` plus ``n_lines`` (before)
        and ``n_dropped``.  With ``spare_emptied`` a document that would be left
        without text keeps all its lines.  A null or empty text is one empty
        line and comes back empty.  Repeated rows are cleaned alike.
        """
        least = self.least_chars
        # at most SHARDS filters of MOST_SLOTS slots
        known = {row["shard"]: bytes(row["slots"]) for row in self.filters.collect()}
        shared = self.spark.sparkContext.broadcast(known)

        def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {s: CuckooFilter(np.frombuffer(slots, np.uint16)) for s, slots in shared.value.items()}
            for part, texts in text_slices(batches):
                rows, keys = [], []
                for row, text in zip(part.column(0).to_pylist(), texts):
                    found = [k for k in _keys(text, least) if k[0] % SHARDS in filters and k in filters[k[0] % SHARDS]]
                    rows += [row] * len(found)
                    keys += found
                yield pa.record_batch({"row": pa.array(rows, pa.int64()), "key": pa.array(keys, pa.binary())})

        docs = docs.withColumn("_row", F.xxhash64(key, "text"))
        stopped = docs.select("_row", "text").mapInArrow(suspects, "row bigint, key binary")
        frequent = self.counts.where(F.col("n") >= self.min_docs).select(
            "key", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        )
        confirmed = (
            stopped.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
            .join(frequent, ["key", "salt"])
            .groupBy(F.col("row").alias("_row"))
            .agg(F.collect_set("key").alias("_frequent"))
        )

        def start():
            def work(texts: list[bytes], frequent: list[list[bytes] | None]) -> dict[str, list]:
                out: dict[str, list] = {"text": [], "n_lines": [], "n_dropped": []}
                for text, keys in zip(texts, frequent):
                    lines, gone = text.split(b"\n"), set(map(bytes, keys or ()))
                    kept = [line for line in lines if line_key(line, least) not in gone] if gone else lines
                    if spare_emptied and not any(map(bytes.strip, kept)):
                        kept = lines
                    out["text"].append(b"\n".join(kept).decode("utf-8", "replace"))
                    out["n_lines"].append(len(lines))
                    out["n_dropped"].append(len(lines) - len(kept))
                return out

            return work

        columns = [c for c in docs.columns if c != "_row"]
        found = docs.join(confirmed, "_row", "left")
        schema = "text string, n_lines bigint, n_dropped bigint"
        return append_columns(found, start, schema, columns, beside="_frequent")
