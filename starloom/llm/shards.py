"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Documents with the same text form a group and stay together.  Each group goes
to the shard where the dot product of its size vector with the shard's residual
capacity is highest, largest groups first.  Groups big enough to unbalance a
shard are few, whatever the corpus, and are placed one after another; the many
small ones are placed in parallel cells, each with an equal share of what the
big ones left free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir

FINE = 20_000
CELLS = 64
SLOT_RUNS = 256
TOP_UP = 0.25
MEASURES = ("size", "tokens", "rows")


class _Shards:
    """Residual capacity of every shard, as shares of the totals.

    The smallest groups, which hold the last ``TOP_UP`` of the bytes, weigh
    bytes alone, so that a group of unusual proportions leaves no shard short.
    """

    def __init__(self, room: np.ndarray):
        self.room = room.copy()
        self.last = room[:, 0].sum() * TOP_UP

    def place(self, need: np.ndarray) -> int:
        joint = self.room[:, 0].sum() > self.last
        shard = int((self.room @ need if joint else self.room[:, 0]).argmax())
        self.room[shard] -= need
        return shard


def _measured(docs: DataFrame, key: str) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col(key),
        F.xxhash64(text).alias("copies"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("bigint").alias("tokens"),
        F.lit(1).cast("bigint").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """One row per document: key, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length plus 1 (null text: 1); tokens are runs
    between white space.  ``slot`` numbers a shard's documents from 0 by key,
    without gaps.  A group larger than half a shard is dealt out by key in
    pieces; all others stay whole.  Repeated rows are sharded like any other.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "shards")
    _measured(docs, key).write.parquet(f"{path}/measured")
    rows = spark.read.parquet(f"{path}/measured")
    total = rows.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    total = np.array([max(total[m] or 0, 1) for m in MEASURES], np.float64)

    def share():
        return F.greatest(*[F.col(m) / float(t) for m, t in zip(MEASURES, total)])

    sums = [F.sum(m).alias(m) for m in MEASURES]
    # at most 2 * shards groups for each measure
    split = {
        g["copies"]: int(np.ceil(g["share"] * shards * 16))
        for g in rows.groupBy("copies").agg(*sums).select("copies", share().alias("share"))
        .where(F.col("share") > 1 / (2 * shards)).collect()
    }
    pieces = F.lit(1)
    for copies, count in split.items():
        pieces = F.when(F.col("copies") == copies, count).otherwise(pieces)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(key), pieces))
    groups = rows.groupBy("copies", "piece").agg(*sums)

    # at most FINE groups for each measure
    large = groups.where(share() > 1 / FINE).toPandas().sort_values([*MEASURES, "copies", "piece"], ascending=False)
    state = _Shards(np.full((shards, 3), 1 / shards))
    large["shard"] = [state.place(need) for need in large[list(MEASURES)].to_numpy(np.float64) / total]
    room = state.room / CELLS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, None
        for batch in batches:
            needs = np.column_stack([batch.column(i).to_numpy() for i in (3, 4, 5)]) / total
            chosen = []
            for at, need in zip(batch.column(0).to_pylist(), needs):
                if at != cell:
                    cell, held = at, _Shards(np.roll(room, at, axis=0))
                chosen.append((held.place(need) - at) % shards)
            yield pa.record_batch(
                [batch.column(1), batch.column(2), pa.array(chosen, pa.int32())], names=["copies", "piece", "shard"]
            )

    order = ["cell", F.col("size").desc(), "copies", "piece"]
    small = (
        groups.where(share() <= 1 / FINE)
        .select(F.pmod(F.xxhash64("copies", "piece"), F.lit(CELLS)).cast("int").alias("cell"), "copies", "piece", *MEASURES)
        .repartition(CELLS, "cell")
        .sortWithinPartitions(*order)
        .mapInArrow(place, "copies bigint, piece bigint, shard int")
    )
    placed = spark.createDataFrame(
        large[["copies", "piece", "shard"]].values.tolist(), "copies bigint, piece bigint, shard int"
    )
    kept = [key, "size", "text_crc32"]
    by_group = ["copies", "piece"]
    big = rows.join(F.broadcast(placed), by_group).select(*kept, "shard")
    rest = rows.join(F.broadcast(placed.select(*by_group)), by_group, "left_anti").join(small, by_group).select(*kept, "shard")
    big.unionByName(rest).write.parquet(f"{path}/placed")
    return _slots(spark.read.parquet(f"{path}/placed"), key)


def _slots(placed: DataFrame, key: str) -> DataFrame:
    """Number each shard's rows from 0: runs of keys by hash, then by key inside a run."""
    placed = placed.withColumn("run", F.pmod(F.xxhash64(key), F.lit(SLOT_RUNS)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each shard and run
    starts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "run").orderBy(key, "text_crc32", "size")
    return (
        placed.withColumn("at", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["shard", "run"])
        .select(key, "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot"))
    )
