"""Collocations: phrases of two and three words that stand together more often than their parts would.

Counting works on suffixes cut after three words.  A first scan counts words.
It also tells how far a prefix must be extended until few enough suffixes begin
with it: by the next word, as long as its words are frequent.  Prefixes are
dealt to groups that fit a memory budget, a second scan sends every suffix to
the group of its prefix, and each group becomes a tree of its own, whose leaf
totals add up to the counts of all phrases in it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.words import Memo, combine, text_slices, word_hashes
from starloom.session import new_run_dir

# A byte that no text holds stands for the end of a piece; A-Z become a-z.
END = b"\xff"
PIECE_BYTES = bytes(255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256)).lower()
# suffixes that a task holds at once; word codes must fit CODE_BITS
CODE_BITS = 21
BUDGET = (1 << CODE_BITS) - 2
UNKNOWN = "und"
PARTS = 64
TREE = "group int, one binary, one_n binary, two binary, two_n binary, three binary, n binary"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, with ``END`` between its pieces."""
    return text.translate(PIECE_BYTES).replace(END, b" \xff ").split()


def _seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def _starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]][: len(values)])


def count_words(docs: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Rows (lang, word, key, n) for every word of ``docs`` (lang, text), and one for the empty word with the total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for part, texts in text_slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), texts):
                held.setdefault(lang, Counter()).update(tokens(text))
            if sum(map(len, held.values())) > budget // 4:
                yield from rows(held)
                held = {}
        yield from rows(held)

    def rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            found.pop(END, None)
            total, seed = found.total(), _seed(lang)
            words, often = [b"", *found], [total, *found.values()]
            keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words)).view(np.int64)
            columns = [pa.array([lang] * len(words)), pa.array(words).cast(pa.string()), pa.array(keys), pa.array(often)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])

    return docs.mapInArrow(run, "lang string, word string, key bigint, n bigint").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def suffix_trees(hashes: np.ndarray, begins: np.ndarray, frequent: np.ndarray, groups: int) -> Iterator[dict]:
    """The suffixes that begin at the marked words, as one tree for each group that has any; 0 ends a piece."""
    names, code = np.unique(np.r_[hashes, np.zeros(2, np.uint64)], return_inverse=True)
    one, two, three = code[:-2], code[1:-1], code[2:]
    found = (one << 2 * CODE_BITS) | (two << CODE_BITS) | np.where(two > 0, three, 0)
    found, often = np.unique(found[begins & (one > 0)], return_counts=True)
    codes = [(found >> shift) & ((1 << CODE_BITS) - 1) for shift in (2 * CODE_BITS, CODE_BITS, 0)]
    one, two, three = (names[c] for c in codes)
    common = np.isin(names, frequent)
    longer = common[codes[0]]
    prefix = np.where(longer, combine(one, two), one)
    prefix = np.where(longer & common[codes[1]], combine(prefix, three), prefix)
    group = (combine(prefix, prefix) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, _starts(group[order])[1:]) if len(order) else []:
        pair, first = _starts(found[rows] >> CODE_BITS), _starts(found[rows] >> 2 * CODE_BITS)
        yield {
            "group": int(group[rows[0]]),
            "one": one[rows][first].tobytes(),
            "one_n": np.diff(np.r_[first, len(rows)]).astype(np.uint32).tobytes(),
            "two": two[rows][pair].tobytes(),
            "two_n": np.diff(np.r_[pair, len(rows)]).astype(np.uint32).tobytes(),
            "three": three[rows].tobytes(),
            "n": often[rows].astype(np.uint32).tobytes(),
        }


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of one row of every key, and the key's sum of ``n``."""
    order = np.argsort(keys)
    starts = _starts(keys[order])
    return order[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def phrase_counts(trees: pa.Table, frequent: np.ndarray, least: int) -> pa.Table:
    """Phrases of a group's trees found ``least`` times or more, as word hashes (``three`` is 0 in a pair).

    Pairs of two frequent words are spread over groups; their rows come whatever their number.
    """

    def whole(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(v.as_py(), kind) for v in trees[name]])

    one = np.repeat(whole("one", np.uint64), whole("one_n", np.uint32))
    two = np.repeat(whole("two", np.uint64), whole("two_n", np.uint32))
    three, n = whole("three", np.uint64), whole("n", np.uint32).astype(np.int64)
    pair = combine(one, two)
    leaf, total = _totals(combine(pair, three), n)
    kept = (total >= least) & (three[leaf] != 0)
    short, sums = _totals(pair[leaf], total)
    short = leaf[short]
    spread = np.isin(one[short], frequent) & np.isin(two[short], frequent)
    also = ((sums >= least) | spread) & (two[short] != 0)
    rows = np.r_[leaf[kept], short[also]]
    last = np.r_[three[leaf[kept]], np.zeros(also.sum(), np.uint64)]
    columns = [a.view(np.int64) for a in (one[rows], two[rows], last)]
    return pa.table([*columns, np.r_[total[kept], sums[also]]], names=["one", "two", "three", "n"])


def count_phrases(docs: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """Rows (one, two, three, n) for the phrases of ``docs`` (lang, text) found ``least`` times or more."""
    total = words.where("word = ''").agg(F.sum("n")).first()[0] or 0
    groups = -(-total // budget) or 1
    # at most 16 words for each group are that frequent
    common = words.where((F.col("n") > budget // 16) & (F.col("word") != "")).select("key").toArrow()["key"]
    frequent = docs.sparkSession.sparkContext.broadcast(common.to_numpy().view(np.uint64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos: dict[str, Memo] = {}
        held, size = [], 0
        for part, texts in text_slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), texts):
                if lang not in memos:
                    seed = _seed(lang)
                    memos[lang] = Memo(lambda w, seed=seed: xxhash.xxh64_intdigest(w, seed) if w != END else 0)
                found = word_hashes(memos[lang], [*tokens(text), END])
                # a very long text goes in parts, each with the two words that follow its last
                for start in range(0, len(found), budget // 2):
                    words = found[start : start + budget // 2 + 2]
                    if size + len(words) > budget:
                        yield from rows(held)
                        held, size = [], 0
                    held.append((words, np.arange(len(words)) < budget // 2))
                    size += len(words)
        yield from rows(held)

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if held:
            for row in suffix_trees(*map(np.concatenate, zip(*held)), frequent.value, groups):
                yield pa.record_batch({k: pa.array([v], pa.int32()) if k == "group" else [v] for k, v in row.items()})

    def merge(trees: pa.Table) -> pa.Table:
        return phrase_counts(trees, frequent.value, least)

    found = docs.mapInArrow(scan, TREE).groupBy("group").applyInArrow(merge, "one bigint, two bigint, three bigint, n bigint")
    return found.groupBy("one", "two", "three").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, least: int = 10, most: int = 2000, text: str = "text", lang: str = "lang", budget: int = BUDGET
) -> DataFrame:
    """The ``most`` highest-scoring phrases of every language: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest
    cut, ``n`` all words of the language.  A phrase found fewer than ``least``
    times doesn't count, nor does one that lies within a longer phrase at least
    half of the time.  A null text is empty, a null language ``und``.  Words
    are told apart by 64-bit hashes.  ``budget`` bounds the suffixes that a task holds.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    docs = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(f"`{text}`").cast("string").alias("text")
    )
    count_words(docs, budget).where((F.col("n") >= least) | (F.col("word") == "")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    count_phrases(docs, words, least, budget).write.parquet(f"{path}/phrases")
    phrases = spark.read.parquet(f"{path}/phrases")
    pairs, triples = phrases.where("three = 0").drop("three"), phrases.where("three != 0")

    totals, words = words.where("word = ''").select("lang", "n"), words.where("word != ''")

    def named(place: str) -> DataFrame:
        return words.select(F.col("key").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))

    longer = triples.select("one", "two", "n").unionByName(triples.select(F.col("two").alias("one"), F.col("three").alias("two"), "n"))
    longer = longer.groupBy("one", "two").agg(F.max("n").alias("longer"))
    short = pairs.join(longer, ["one", "two"], "left").where("longer IS NULL OR 100 * longer < 50 * n")
    short = short.join(named("one"), "one").join(named("two"), "two").select(
        "one", F.concat_ws(" ", "one_word", "two_word").alias("phrase"), "n", _cuts(("one_n", "two_n"))
    )
    long = triples.join(pairs.withColumnRenamed("n", "first_n"), ["one", "two"])
    long = long.join(pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("n").alias("last_n")), ["two", "three"])
    long = long.join(named("one"), "one").join(named("two"), "two").join(named("three"), "three").select(
        "one", F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), "n", _cuts(("one_n", "last_n"), ("first_n", "three_n"))
    )
    found = short.unionByName(long).join(words.select(F.col("key").alias("one"), "lang"), "one")
    found = found.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of every part of a language first, so that no task ranks all of its phrases
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return found.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def _cuts(*parts: tuple[str, str]) -> Column:
    """The lowest-scoring cut of a phrase found ``n`` times, from the counts of its two parts at each cut."""
    cuts = [
        # 38 digits hold the products of counts up to 10^15
        F.struct(
            F.expr(f"(1000000 * CAST(n AS DECIMAL(18)) * n) DIV (CAST({l} AS DECIMAL(18)) * {r})").alias("score"),
            F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"),
        )
        for k, (l, r) in enumerate(parts)
    ]
    return F.array_min(F.array(*cuts)).alias("cut")
