"""Tables that change by key: a commit rewrites only the buckets that its rows fall into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sinks.tables import append_record, table_path

COMMITS = "number int, buckets array<int>"


class StateTable:
    """A table under ``root`` whose rows lie in buckets by the hash of their ``key``.

    A commit writes the new rows of its buckets beside the old ones and then
    adds one record, which makes them current.  A stopped commit changes
    nothing, and readers of the version before can finish.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, buckets: int = 32):
        self.spark, self.root, self.name, self.key, self.buckets = spark, root, name, key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def current_buckets(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        try:
            commits = self.spark.read.schema(COMMITS).json(table_path(self.root, f"{self.name}_commits"))
        except AnalysisException:  # nothing committed yet
            return {}
        latest = commits.select(F.explode("buckets").alias("bucket"), "number").groupBy("bucket").agg(F.max("number").alias("number"))
        return {r.bucket: f"{table_path(self.root, self.name)}/commit={r.number}/bucket={r.bucket}" for r in latest.collect()}

    def read(self) -> DataFrame | None:
        """The current rows; None before the first commit."""
        folders = self.current_buckets()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the rows of the buckets that ``rows`` touch by ``combine(current rows there, rows)``."""
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        touched = sorted(r.bucket for r in rows.select(self._bucket()).distinct().collect())
        if touched:
            folders = self.current_buckets()
            number = 1 + max((int(f.split("/commit=")[1].split("/")[0]) for f in folders.values()), default=0)
            held = [folders[b] for b in touched if b in folders]
            merged = combine(self.spark.read.parquet(*held) if held else None, rows)
            place = f"{table_path(self.root, self.name)}/commit={number}"
            merged.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(place)
            append_record(self.spark, self.root, f"{self.name}_commits", f"{number:09}", {"number": number, "buckets": touched})
        rows.unpersist()
