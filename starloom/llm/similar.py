"""Near duplicates: an exact Jaccard join of word shingles with prefix filtering.

Shingles are ordered rare first.  Two sets that are similar enough share one of
their first few shingles, so only those prefixes are joined.  Length, position
and a histogram of the remaining shingles rule out most pairs that meet there;
the rest are verified once.  Documents with equal sets are one class.

Within a large group of near copies not every pair is looked at: first each
list of a shared shingle is tested against its most typical member, and later
rounds only take pairs whose two sides are not yet connected.  No link between
groups is lost that way, and a group costs about its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import tables
from starloom.llm.components import components
from starloom.llm.words import append_columns, hash_memo, text_slices, windows, word_hashes
from starloom.session import new_run_dir

COUNTERS = 1 << 20
GROUPS = 128
STAR_ROUNDS = 4
KNOWN_CLASSES = 1_000_000
PAIR = "a bigint, b bigint"


def shingle_hashes(memo, text: bytes, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    words = word_hashes(memo, text.lower().split())
    return windows(words, size if len(words) >= size else len(words)) if len(words) else words


def _ordered(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The distinct shingles, rare first: how often their counter was hit, then their hash."""
    often = counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    return np.unique(often << np.uint64(48) | hashes >> np.uint64(16))


def _class(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _parts(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall in each of ``GROUPS`` parts."""
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes()


class Similar:
    """Near-duplicate groups of ``docs``: Jaccard similarity of at least ``percent`` over ``size``-word shingles."""

    def __init__(self, docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id"):
        self.spark, self.size, self.percent, self.key = docs.sparkSession, size, percent, key
        # a row's hash finds its text again; rows with equal hashes have equal texts
        self.docs = docs.select(F.col(key).alias("key"), "text", F.xxhash64(key, "text").alias("row"))
        self.path = new_run_dir(self.spark, "similar")
        self.counts = self.spark.sparkContext.broadcast(self._count())

    def groups(self) -> DataFrame:
        """One row per document: key, n_shingles (distinct) and component_id, the least key of its group.

        A null, empty or blank text has no shingles and forms a group of its
        own.  Repeated rows are in one group.
        """
        sets = self._labelled()
        least = sets.where("n > 0").groupBy("label").agg(F.min("key").alias("least"))
        return sets.join(least, "label", "left").select(
            F.col("key").alias(self.key),
            F.col("n").cast("bigint").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Of ``docs``, as given at the start, one document of each group: the one with the least key.

        Documents without shingles all stay.
        """
        sets = self._labelled()
        first = sets.where("n > 0").groupBy("label").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"))
        rows = first.select(F.col("first.row").alias("_row"), F.lit(True).alias("_one"))
        rows = rows.unionByName(sets.where("n = 0").select(F.col("row").alias("_row"), F.lit(False).alias("_one")).distinct())
        found = docs.withColumn("_row", F.xxhash64(self.key, "text")).join(rows, "_row")
        again = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
        return found.withColumn("_again", again).where("_again = 1 or not _one").select(*docs.columns)

    def _labelled(self) -> DataFrame:
        """Every document's key, row, class, set size and the label of its group."""
        sets, lists = self._sets(), self._lists()
        members = lists.select("class").distinct()
        labels, edges, every = members.withColumn("label", F.col("class")), None, False
        for step in range(STAR_ROUNDS + 1):
            pairs = self._candidates(lists.join(labels, "class"), step, every)
            found = self._links(self._plausible(pairs, f"{self.path}/pairs{step}"), sets, f"{self.path}/links{step}")
            edges, new = found if edges is None else edges.unionByName(found), found.count()
            if new:
                joined = components(edges, f"{self.path}/components{step}")
                labels = members.join(joined, F.col("class") == F.col("node"), "left").select(
                    "class", F.coalesce("component", "class").alias("label")
                )
            if every:
                break
            # once another first member connects little more, all pairs still open are looked at
            every = step == STAR_ROUNDS - 1 or (step > 0 and 100 * new <= first)
            first = new if step == 0 else first
        return sets.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))

    def _count(self) -> np.ndarray:
        """How often each shingle counter is hit over all documents, as 16-bit numbers in the same order."""
        size = self.size

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memo, held = hash_memo(), np.zeros(COUNTERS, np.int64)
            for _, texts in text_slices(batches):
                for text in texts:
                    np.add.at(held, (shingle_hashes(memo, text, size) % np.uint64(COUNTERS)).astype(np.int64), 1)
            yield from tables.emit({"hits": held})

        found = tables.gather(self.docs.select("text").mapInArrow(count, tables.SCHEMA), {"hits": COUNTERS})["hits"]
        return np.ceil(found * min(1.0, 65535 / max(found.max(), 1))).astype(np.uint16)

    def _sets(self) -> DataFrame:
        """Every document's class and set size; prefix and histogram only where a task first meets the class."""
        size, percent, counts = self.size, self.percent, self.counts

        def start():
            memo, met = hash_memo(), set()

            def work(texts: list[bytes]) -> dict[str, list]:
                out: dict[str, list] = {"class": [], "n": [], "prefix": [], "parts": []}
                for text in texts:
                    shingles = _ordered(shingle_hashes(memo, text, size), counts.value)
                    name, n = _class(shingles), len(shingles)
                    new = n > 0 and name not in met
                    if len(met) >= KNOWN_CLASSES:
                        met.clear()
                    met.add(name)
                    out["class"].append(name)
                    out["n"].append(n)
                    out["prefix"].append(shingles[: n - -(-n * percent // 100) + 1].tobytes() if new else None)
                    out["parts"].append(_parts(shingles) if new else None)
                return out

            return work

        found = append_columns(self.docs, start, "class bigint, n int, prefix binary, parts binary", ["key", "row"])
        found.write.parquet(f"{self.path}/sets")
        return self.spark.read.parquet(f"{self.path}/sets").select("key", "row", "class", "n")

    def _lists(self) -> DataFrame:
        """Prefix shingles met more than once: shingle, class, set size and place in the class's order."""
        names = ["shingle", "class", "n", "place"]

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    prefixes = [np.frombuffer(p, np.int64) for p in part.column(2).to_pylist()]
                    lengths = [len(p) for p in prefixes]
                    columns = [
                        np.concatenate(prefixes),
                        np.repeat(part.column(0).to_numpy(), lengths),
                        np.repeat(part.column(1).to_numpy(), lengths),
                        np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sorted rows that have the shingle of the row before or after them."""
            last = None
            for batch in batches:
                rows = [c.to_numpy() for c in batch.columns]
                if last is not None:
                    rows = [np.concatenate([had, row]) for had, row in zip(last[0], rows)]
                met = np.zeros(len(rows[0]), bool)
                same = rows[0][1:] == rows[0][:-1]
                met[1:] |= same
                met[:-1] |= same
                met[0] |= last is not None and last[1]
                last = [row[-1:] for row in rows], bool(met[-1])
                met[-1] = False
                yield pa.RecordBatch.from_arrays([pa.array(row[met]) for row in rows], names=names)
            if last is not None and last[1]:
                yield pa.RecordBatch.from_arrays([pa.array(row) for row in last[0]], names=names)

        schema = "shingle bigint, class bigint, n int, place int"
        prefixes = self.spark.read.parquet(f"{self.path}/sets").where("prefix is not null").select("class", "n", "prefix")
        rows = prefixes.mapInArrow(spread, schema).repartition("shingle").sortWithinPartitions("shingle")
        rows.mapInArrow(shared, schema).distinct().write.parquet(f"{self.path}/lists")
        return self.spark.read.parquet(f"{self.path}/lists")

    def _candidates(self, listed: DataFrame, step: int, every: bool) -> DataFrame:
        """Unconnected pairs of a list that pass the length and position filters.

        Each member is paired with the list's first, or with all of them if
        ``every``.  First is the class with the fewest rarer shingles of its
        own, which in a group of near copies is the one the others vary; later
        steps take another at random.
        """
        percent = self.percent

        def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
                old = 0 if held is None else len(held)
                rows = rows if held is None else np.vstack([held, rows])
                starts = np.maximum.accumulate(
                    np.where(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]]), np.arange(len(rows)), 0)
                )
                right = np.arange(old, len(rows))
                left = right - 1 if every else starts[right]
                while True:
                    open_ = left >= starts[right] if every else left < right
                    left, right = left[open_], right[open_]
                    if not len(left):
                        break
                    yield from passed(rows[left], rows[right])
                    if not every:
                        break
                    left = left - 1
                held = rows[starts[-1] :] if every else rows[starts[-1] : starts[-1] + 1]

        def passed(x: np.ndarray, y: np.ndarray) -> Iterator[pa.RecordBatch]:
            n, m = x[:, 2], y[:, 2]
            needed = -(-percent * (n + m) // (100 + percent))
            # holds where the two sets first meet, and every pair comes up there
            most = np.minimum(n - x[:, 3], m - y[:, 3])
            good = (x[:, 4] != y[:, 4]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (most >= needed)
            a, b = x[good, 1], y[good, 1]
            yield pa.record_batch({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

        order = ["place", "n", "class"] if step == 0 else [F.xxhash64("class", F.lit(step)), "class"]
        rows = listed.select("shingle", "class", "n", "place", "label")
        return rows.repartition("shingle").sortWithinPartitions("shingle", *order).mapInArrow(pair, PAIR).distinct()

    def _joined(self, pairs: DataFrame, known: DataFrame, column: str) -> DataFrame:
        """``pairs`` with ``column`` of both sides."""
        one, two = (known.select(F.col("class").alias(side), F.col(column).alias(f"of_{side}")) for side in "ab")
        return pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b")

    def _matching(self, found: DataFrame, overlap) -> DataFrame:
        """Pairs whose ``overlap`` reaches what the similarity asks of their sizes."""
        percent = self.percent

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = zip(*(batch.column(i).to_pylist() for i in (2, 3)))
                good = []
                for x, y in sides:
                    shared, total = overlap(x, y)
                    good.append((100 + percent) * shared >= percent * total)
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        return found.mapInArrow(verify, PAIR)

    def _plausible(self, pairs: DataFrame, path: str) -> DataFrame:
        """Suffix filter: what the histograms of two sets differ in cannot be shared."""

        def overlap(x: bytes, y: bytes) -> tuple[int, int]:
            one, two = np.frombuffer(x, np.int32), np.frombuffer(y, np.int32)
            return int(np.minimum(one, two).sum()), int(one.sum() + two.sum())

        known = self.spark.read.parquet(f"{self.path}/sets").where("parts is not null")
        known = known.groupBy("class").agg(F.min("parts").alias("parts"))
        self._matching(self._joined(pairs, known, "parts"), overlap).write.parquet(path)
        return self.spark.read.parquet(path)

    def _links(self, pairs: DataFrame, sets: DataFrame, path: str) -> DataFrame:
        """The pairs that are similar enough, each verified once on its whole sets."""
        size, counts = self.size, self.counts

        def overlap(x: bytes, y: bytes) -> tuple[int, int]:
            one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            return len(np.intersect1d(one, two, assume_unique=True)), len(one) + len(two)

        def start():
            memo = hash_memo()

            def work(texts: list[bytes]) -> dict[str, list]:
                found = [_ordered(shingle_hashes(memo, text, size), counts.value) for text in texts]
                return {"class": [_class(s) for s in found], "shingles": [s.tobytes() for s in found]}

            return work

        asked = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        sets.join(asked, "class", "left_semi").groupBy("class").agg(F.min("row").alias("row")).select("row").write.parquet(
            f"{path}-rows"
        )
        texts = self.docs.join(self.spark.read.parquet(f"{path}-rows"), "row", "left_semi")
        append_columns(texts, start, "class bigint, shingles binary", []).dropDuplicates(["class"]).write.parquet(f"{path}-sets")
        known = self.spark.read.parquet(f"{path}-sets")
        self._matching(self._joined(pairs, known, "shingles"), overlap).write.parquet(path)
        return self.spark.read.parquet(path)
