"""Ranked search: the documents that answer a text best, from an index in strata of equal length norm.

A document's length enters its scores through one whole number, ``norm``.  The
index keeps documents of equal norm together and lists a stratum's documents
by term and, within a term, by how often they hold it, so an impact is computed
once for each frequency.  The highest frequency of every term bounds what a
stratum can score; strata are visited from the highest bound down, and skipped
once they can't reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from starloom.llm.words import hash_memo, text_slices, word_hashes
from starloom.session import new_run_dir

# digits, letters and everything beyond ASCII make up terms; A-Z become a-z
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
HELD_WORDS = 1 << 20
HELD_DOCS = 1 << 16
HELD_WEIGHTS = 1 << 23
HELD_SCORES = 1 << 21


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def impact(often: np.ndarray, norm: int) -> np.ndarray:
    """What ``often`` occurrences of a term count in a document of that norm."""
    return (1_000_000_000 * often) // (1000 * often + 20 * norm)


def weight(holding: int, docs: int) -> int:
    """What a term counts that ``holding`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]][: len(values)])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def strata(keys: pa.Array, norms: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
    """Index rows of some documents; ``hashes`` holds their terms one document after the other."""
    levels, level = np.unique(norms, return_inverse=True)
    by_level = np.argsort(level, kind="stable")
    place = np.empty(len(level), np.int64)
    place[by_level] = np.arange(len(level))
    names, code = np.unique(hashes, return_inverse=True)
    found = (np.repeat(level, lengths) * len(names) + code) * len(level) + np.repeat(place, lengths)
    found, often = np.unique(found, return_counts=True)
    pair, place = found // len(level), found % len(level)
    order = np.argsort(pair * (often.max() + 1) + often, kind="stable")
    pair, often, place = pair[order], often[order], place[order]
    group = _starts(pair * (often.max() + 1) + often)
    term = _starts(pair[group])
    sizes, groups = np.diff(np.r_[group, len(pair)]), np.diff(np.r_[term, len(group)])
    term_level, term_name = np.divmod(pair[group[term]], len(names))
    doc_ends = np.cumsum(np.bincount(level))
    term_ends = np.searchsorted(term_level, np.arange(len(levels)), "right")
    group_ends = np.r_[term, len(group)][term_ends]
    ends = np.r_[group, len(pair)][group_ends]
    for i, norm in enumerate(levels):
        docs, t, g, p = (slice(e[i - 1] if i else 0, e[i]) for e in (doc_ends, term_ends, group_ends, ends))
        yield {
            "norm": int(norm),
            "keys": keys.take(pa.array(by_level[docs])),
            "terms": names[term_name[t]].tobytes(),
            "groups": groups[t].astype(np.uint32).tobytes(),
            "often": often[group[g]].astype(np.uint32).tobytes(),
            "sizes": sizes[g].astype(np.uint32).tobytes(),
            "places": (place[p] - docs.start).astype(np.uint16).tobytes(),
        }


class Stratum:
    """One index row, opened for the asked terms; ``asked`` are those of them it holds."""

    def __init__(self, row: dict, asked: np.ndarray):
        held = np.frombuffer(row["terms"], np.uint64)
        at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
        self.asked = np.flatnonzero(held[at] == asked)
        self.term, self.row = at[self.asked], row
        self.groups = np.frombuffer(row["groups"], np.uint32).astype(np.int64)
        self.often = np.frombuffer(row["often"], np.uint32).astype(np.int64)
        self.ends = np.cumsum(self.groups)

    def holding(self) -> np.ndarray:
        """How many documents hold each of the terms."""
        ends = np.r_[0, np.cumsum(np.frombuffer(self.row["sizes"], np.uint32).astype(np.int64))][np.r_[0, self.ends]]
        return np.diff(ends)[self.term]

    def most(self) -> np.ndarray:
        """The highest impact of each of the terms."""
        return impact(self.often[self.ends[self.term] - 1], self.row["norm"])

    def impacts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term (as a place in ``asked``), document and impact of every posting."""
        sizes = np.frombuffer(self.row["sizes"], np.uint32).astype(np.int64)
        often, which = np.unique(self.often, return_inverse=True)
        values = impact(often, self.row["norm"])[which]
        groups = self.groups[self.term]
        group = _ranges(self.ends[self.term] - groups, groups)
        sizes, starts = sizes[group], (np.cumsum(sizes) - sizes)[group]
        places = np.frombuffer(self.row["places"], np.uint16)[_ranges(starts, sizes)]
        return np.repeat(np.repeat(np.arange(len(groups)), groups), sizes), places, np.repeat(values[group], sizes)


class Best:
    """The best ``most`` documents of every item, equal scores by ascending key."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items)
        self.item, self.score, self.key = np.zeros(0, np.int64), np.zeros(0), None

    def add(self, item: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        item, score = np.r_[self.item, item], np.r_[self.score, score]
        key = key if self.key is None else np.concatenate([self.key, key])
        order = np.lexsort((np.unique(key, return_inverse=True)[1], -score, item))
        ordered = item[order]
        rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        order = order[rank < self.most]
        last = order[rank[rank < self.most] == self.most - 1]
        self.least[item[last]] = score[last]
        self.item, self.score, self.key = item[order], score[order], key[order]


@dataclass
class Asked:
    """Items and their terms as pairs, each with the term's weight."""

    items: pa.Array
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        """Weights by item and term.  Scores are whole numbers; doubles hold them exactly up to 2^53."""
        exact = self.weights.max(initial=1) * 1_000_000 * np.bincount(self.item).max(initial=1) < 1 << 53
        out = np.zeros((len(self.items), len(self.terms)), np.float64 if exact else np.int64)
        out[self.item, self.term] = self.weights
        return out


def _visit(batches: Iterator[pa.RecordBatch], asked: Asked, most: int) -> Best:
    weights, best = asked.table(), Best(len(asked.items), most)
    for batch in batches:
        found = [Stratum(row, asked.terms) for row in _rows(batch)]
        bounds = [weights[:, s.asked] @ s.most() for s in found]
        for i in sorted(range(len(found)), key=lambda i: -bounds[i].max(initial=0)):
            items = np.flatnonzero(bounds[i] >= best.least)
            if not len(items):
                continue
            stratum, keys = found[i], found[i].row["keys"]
            named = keys.is_valid().to_numpy(zero_copy_only=False)
            term, place, value = stratum.impacts()
            held = weights[np.ix_(items, stratum.asked)]
            width = max(1, HELD_SCORES // max(len(items), len(stratum.asked)))
            for start in range(0, len(keys), width):
                here = (place >= start) & (place < start + width)
                values = np.zeros((len(stratum.asked), min(width, len(keys) - start)), weights.dtype)
                values[term[here], place[here] - start] = value[here]
                scores = held @ values
                item, doc = np.nonzero((scores >= best.least[items][:, None]) & named[start : start + width])
                if len(item):
                    found_keys = keys.take(pa.array(doc + start)).to_numpy(zero_copy_only=False)
                    best.add(items[item], scores[item, doc], found_keys)
    return best


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    for i in range(batch.num_rows):
        row = {name: batch.column(j)[i] for j, name in enumerate(names)}
        yield {n: v.values if n == "keys" else v.as_py() for n, v in row.items()}


class Index:
    """An index of all ``docs``.

    Terms are told apart by 64-bit hashes.  A null text has no terms.
    Documents without a ``key`` count in the statistics but can't be returned;
    a repeated row is a document of its own.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text"):
        self.spark, self.path, self.key = docs.sparkSession, new_run_dir(docs.sparkSession, "ranking"), docs.schema[key]
        docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lengths = [len(terms(text)) for _, texts in text_slices(batches) for text in texts]
            yield pa.record_batch({"docs": [sum(map(bool, lengths))], "words": [sum(lengths)]})

        total = docs.mapInArrow(measure, "docs bigint, words bigint").agg(F.sum("docs"), F.sum("words")).first()
        self.docs, words = total[0] or 0, total[1] or 0
        count = self.docs
        schema = StructType([StructField("norm", LongType()), StructField("keys", ArrayType(self.key.dataType))])
        for name in ("terms", "groups", "often", "sizes", "places"):
            schema = schema.add(name, BinaryType())

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memo, keys, hashes, held = hash_memo(), [], [], 0

            def rows() -> Iterator[pa.RecordBatch]:
                lengths = np.array([len(h) for h in hashes])
                norms = 50 + (50 * lengths * count) // words
                for row in strata(pa.concat_arrays(keys), norms, lengths, np.concatenate(hashes)):
                    listed = pa.ListArray.from_arrays(pa.array([0, len(row["keys"])], pa.int32()), row["keys"])
                    yield pa.record_batch({n: listed if n == "keys" else [v] for n, v in row.items()})

            for part, texts in text_slices(batches):
                found = [word_hashes(memo, terms(text)) for text in texts]
                full = np.flatnonzero([len(h) > 0 for h in found])
                keys.append(part.column(0).take(pa.array(full)))
                hashes += [found[i] for i in full]
                held += sum(map(len, found))
                if held > HELD_WORDS or len(hashes) > HELD_DOCS // 2:
                    yield from rows()
                    keys, hashes, held = [], [], 0
            if held:
                yield from rows()

        docs.mapInArrow(build, schema).write.parquet(f"{self.path}/index")
        self.strata = self.spark.read.parquet(f"{self.path}/index")

    def _holding(self, asked: np.ndarray) -> np.ndarray:
        """How many documents hold each of the asked terms."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(len(asked), np.int64)
            for batch in batches:
                for row in _rows(batch):
                    stratum = Stratum(row, asked)
                    held[stratum.asked] += stratum.holding()
            yield pa.record_batch({"term": np.flatnonzero(held), "n": held[held > 0]})

        columns = self.strata.select("terms", "groups", "often", "sizes")
        rows = columns.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(len(asked), np.int64)
        out[rows["term"].to_numpy()] = rows["n"].to_numpy()
        return out

    def _search(self, rows: pa.Table, most: int, schema: str) -> DataFrame:
        """The best documents of every task for some items, given as rows (item, term)."""
        items = rows["item"].combine_chunks().dictionary_encode()
        names, term = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        weights = np.array([weight(n, self.docs) for n in self._holding(names).tolist()])
        asked = Asked(items.dictionary, names, items.indices.to_numpy(), term, weights[term])
        sent = self.spark.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _visit(batches, sent.value, most)
            if best.key is not None:
                found = [sent.value.items.take(pa.array(best.item)), pa.array(best.key), best.score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["item", "key", "score"])

        return self.strata.mapInArrow(run, schema)

    def search(self, items: DataFrame, most: int = 50, key: str = "item_id", text: str = "text") -> DataFrame:
        """The ``most`` best documents of every item: item key, rank, document key, score.

        Rows with one item key make up one item; a null item key is left out.
        Items are taken in blocks whose weights fit a task's memory, each of
        which reads the index once.
        """
        schema = StructType([StructField("item", items.schema[key].dataType), StructField("key", self.key.dataType)]).add("score", LongType())

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memo = hash_memo()
            for part, texts in text_slices(batches):
                found = [np.unique(word_hashes(memo, terms(text))) for text in texts]
                item = np.repeat(np.arange(len(found)), [len(h) for h in found])
                yield pa.record_batch({"item": part.column(0).take(pa.array(item)), "term": np.concatenate(found).view(np.int64)})

        asked = items.select(F.col(f"`{key}`").alias("item"), F.col(f"`{text}`").cast("string").alias("text")).where("item IS NOT NULL")
        pairs = asked.mapInArrow(split, StructType([schema["item"]]).add("term", LongType())).distinct()
        path = new_run_dir(self.spark, "asked")
        pairs.write.parquet(path)
        pairs = self.spark.read.parquet(path)
        size = pairs.agg(F.countDistinct("item") * F.countDistinct("term")).first()[0]
        blocks = -(-size // HELD_WEIGHTS)
        parts = [
            self._search(pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow(), most, schema)
            for block in range(blocks)
        ]
        found = reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], schema))
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
            F.col("item").alias(key), "rank", F.col("key").alias(self.key.name), "score"
        )
