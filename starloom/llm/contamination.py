"""Benchmark passages in training text, found in a positional inverted index.

The index holds where the benchmark's terms occur in the training documents.
For a passage the two rarest terms are looked up first; their lists, each
shifted by the term's place in the passage, meet where the passage may start.
Only there the other terms' lists are consulted.  Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir

# anything but ASCII signs, capitals and control characters
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# hashes of documents in a broadcast, at most: 32 MB
BROADCAST_ROWS = 4_000_000


def words(text: str) -> Column:
    """The words of a text column, A-Z in lower case; none for a null text."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # lower() also changes letters beyond ASCII, but is much faster where there are none
    lower = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(
        F.translate(whole, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


class Passages:
    """Runs of ``size`` consecutive words of every item; an item of fewer words is one run."""

    def __init__(self, items: DataFrame, path: str, size: int = 10, key: str = "item_id", text: str = "text"):
        self.spark, self.path = items.sparkSession, path
        held = items.select(F.col(key).cast("string").alias("item"), words(text).alias("words")).where(F.size("words") > 0)
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
        runs = held.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("run"))
        runs.withColumn("passage", F.xxhash64("run")).distinct().write.parquet(f"{path}/passages")
        self.runs = self.spark.read.parquet(f"{path}/passages")
        places = self.runs.select("passage", "run").distinct().select("passage", F.posexplode("run").alias("place", "word"))
        places.write.parquet(f"{path}/places")
        self.places = self.spark.read.parquet(f"{path}/places")
        # the empty word marks a document's end, so the index knows every document's length
        terms = self.places.select("word").union(self.spark.sql("SELECT ''")).distinct()
        terms.withColumn("term", F.xxhash64("word")).write.parquet(f"{path}/terms")
        self.terms = self.spark.read.parquet(f"{path}/terms")


def build_index(docs: DataFrame, terms: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """Write and return the postings (row, term, place) of ``terms`` in every document.

    ``row`` is the hash of a document's key and text.  A document's end is a
    posting of the empty term that also carries the key.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, "text").alias("row"), words("text").alias("words"))
    found = rows.select("key", "row", F.posexplode(F.array_append("words", F.lit(""))).alias("place", "word"))
    postings = found.join(terms, "word").select("row", "term", "place", F.when(F.col("word") == "", F.col("key")).alias("key"))
    postings.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def search(postings: DataFrame, passages: Passages, path: str, slop: int = 0) -> DataFrame:
    """Where passages occur: (row, passage, start), with all words in place.

    With ``slop`` each word may stand up to that many places from where the
    rarest word expects it (proximity instead of phrase).
    """
    spark = postings.sparkSession
    often = postings.groupBy("term").agg(F.count(F.lit(1)).alias("often"))
    rare_first = Window.partitionBy("passage").orderBy(F.coalesce("often", F.lit(0)), "place")
    shifts = F.when(F.col("rank") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-slop), F.lit(slop)))
    passages.places.join(passages.terms, "word").join(often, "term", "left").withColumns(
        {"rank": F.row_number().over(rare_first), "n": F.count(F.lit(1)).over(Window.partitionBy("passage"))}
    ).select(
        "passage", "term", "rank", F.expr("shiftleft(1L, place)").alias("bit"), F.col("place").alias("at"),
        F.explode(shifts).alias("shift"), "n",
    ).write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")
    spot = ["row", "passage", "start"]

    rarest = postings.select("row", "term", "place").join(plan.where("rank <= 2"), "term")
    rarest.select("row", "passage", (F.col("place") - F.col("at") - F.col("shift")).alias("start"), "bit", "n").groupBy(
        *spot
    ).agg(F.bit_or("bit").alias("bits"), F.first("n").alias("n")).where(
        (F.bit_count("bits") == F.least("n", F.lit(2))) & (F.col("start") >= -slop)
    ).write.parquet(f"{path}/meetings")
    meetings = spark.read.parquet(f"{path}/meetings")

    others = meetings.select(*spot).join(plan.where("rank > 2"), "passage").select(
        *spot, "term", "bit", (F.col("start") + F.col("at") + F.col("shift")).alias("place")
    )
    meetings.select("row").distinct().write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    # the other rows' postings go before anything is shuffled, as long as the rows fit a broadcast
    rows = F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
    near = postings.select("row", "term", "place").join(rows, "row", "left_semi")
    found = others.join(near, ["row", "term", "place"]).select(*spot, "bit")
    return (
        meetings.select(*spot, F.col("bits").alias("bit")).unionByName(found)
        .groupBy(*spot).agg(F.bit_or("bit").alias("bits"))
        .join(plan.select("passage", "n").distinct(), "passage")
        .where(F.bit_count("bits") == F.col("n"))
        .select(*spot, "n")
    )


def _found(docs: DataFrame, items: DataFrame, size: int, key: str) -> tuple[Passages, DataFrame, DataFrame]:
    """The items' passages, the index over ``docs`` and where passages occur in it."""
    path = new_run_dir(docs.sparkSession, "contamination")
    passages = Passages(items, path, size)
    postings = build_index(docs, passages.terms, f"{path}/postings", key)
    search(postings, passages, path).write.parquet(f"{path}/found")
    return passages, postings, docs.sparkSession.read.parquet(f"{path}/found")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_words, n_hit (words inside any passage found), items (sorted ids) and contaminated.

    ``items`` has item_id and text.  Null and empty texts have no words and
    are clean; so are all documents if there are no items.  Repeated rows get
    the same result each.
    """
    passages, postings, found = _found(docs, items, size, key)
    covered = found.select("row", F.explode(F.expr("sequence(start, start + cast(n as int) - 1)")).alias("place"))
    hits = covered.distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    held = found.select("row", "passage").distinct().join(passages.runs.select("passage", "item"), "passage")
    items_in = held.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    ends = postings.where(F.col("term") == F.xxhash64(F.lit(""))).select(
        F.col("key").alias(key), "row", F.col("place").cast("bigint").alias("n_words")
    )
    return ends.join(hits, "row", "left").join(items_in, "row", "left").select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``."""
    _, _, found = _found(docs, items, size, key)
    rows = found.select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", F.xxhash64(key, "text")).join(rows, "_row", "left_anti").select(*docs.columns)
