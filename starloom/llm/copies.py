"""Exact copies among whole texts, found by their digests.

A Misra-Gries summary names the digests that many documents may share.  For
those the row that stays is looked up exactly and broadcast, so that their
copies are settled where they lie; only rows with other digests are shuffled.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir

# digests that are broadcast, at most; four times as many are tracked while counting
FREQUENT = 4096


def text_digest(text: str = "text") -> Column:
    """SHA-256 in hex of a text whose runs of white space are one space each; a null text is empty."""
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return F.sha2(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", " "), 256)


class Copies:
    """Groups of documents with equal texts.

    The row with the smallest ``key`` stays, null keys coming last.  Among
    rows that repeat key and text one stays.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT):
        self.key, self.text = key, text
        spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "copies")
        docs.select(
            F.col(f"`{key}`").alias("key"), text_digest(text).alias("digest"), F.monotonically_increasing_id().alias("row")
        ).write.parquet(f"{path}/digests")
        self.digests = spark.read.parquet(f"{path}/digests")
        summary = self.digests.select(F.expr(f"inline(approx_top_k(digest, {frequent}, {4 * frequent}))"))
        shared = summary.where("count > 1").select(F.col("item").alias("digest"))
        found = self.digests.join(F.broadcast(shared), "digest").groupBy("digest").agg(
            F.min(self._place()).alias("first"), F.count(F.lit(1)).alias("group_size")
        )
        found.write.parquet(f"{path}/frequent")
        # one row for each frequent digest, so ``frequent`` bounds the broadcast
        self.frequent = F.broadcast(spark.read.parquet(f"{path}/frequent"))

    @staticmethod
    def _place() -> Column:
        return F.struct(F.col("key").isNull().alias("unknown"), "key", "row")

    def groups(self) -> DataFrame:
        """One row per document: ``key``, keep_id (key of the row that stays), group_size, kept, text_sha256."""
        alike = Window.partitionBy("digest")
        rest = self.digests.join(self.frequent, "digest", "left_anti").select(
            "*", F.min(self._place()).over(alike).alias("first"), F.count(F.lit(1)).over(alike).alias("group_size")
        )
        return self.digests.join(self.frequent, "digest").unionByName(rest).select(
            F.col("key").alias(self.key),
            F.col("first.key").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("first.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that stay, with all their columns."""
        own = docs.withColumns({"_digest": text_digest(self.text), "_key": F.col(f"`{self.key}`")})
        first = self.frequent.select(F.col("digest").alias("_digest"), F.struct("first.key").alias("_first"))
        # copies of frequent texts go before anything is shuffled
        own = own.join(first, "_digest", "left").where(F.col("_first").isNull() | F.col("_key").eqNullSafe(F.col("_first.key")))
        stay = self.groups().where("kept").select(F.col("text_sha256").alias("_digest"), F.col("keep_id").alias("_keep"))
        found = own.join(stay, "_digest").where(F.col("_key").eqNullSafe(F.col("_keep")))
        return found.dropDuplicates(["_digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
