"""Load rules over whole tables: insert-if-absent, column upserts, keyed
tables and change-file application.

A Parquet table has no row-level update, so each rule computes the next
version of the table as a DataFrame; the caller writes it to a new
location and switches to it (see ``starloom.sinks.tables``).  Every rule
orders rows by explicit columns rather than arrival, so applying batches
in any order, or applying one batch twice, gives the same table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.relational import _names, dedupe_by_key


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key,
                     order: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order``, whether the table or the batch holds it.

    Where ``order`` follows the time of writing, keys in ``target`` stay as
    they are.  A batch that arrives late but sorts earlier takes its keys over,
    so the outcome does not depend on the order of batches.
    """
    key = _names(key)
    cols = target.columns if target is not None else batch.columns
    both = batch.select(*cols) if target is None else target.unionByName(batch.select(*cols))
    return dedupe_by_key(both, key, order, keep="first")


def upsert_columns(target: DataFrame | None, batch: DataFrame, key, update: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Insert new keys; for existing keys change only the ``update`` columns.

    Non-updated columns keep their first-seen values and updated columns
    take their last-seen values, both by ``order``.  The order columns are
    kept as ``first_<c>`` / ``last_<c>`` so a later, out-of-order batch is
    merged by event time rather than arrival.
    """
    key = _names(key)
    payload = [c for c in batch.columns if c not in key and c not in order]
    fixed = [c for c in payload if c not in update]

    def stamp(df: DataFrame) -> DataFrame:
        return df.select(
            *key,
            F.struct(*[F.col(o) for o in order], *[F.col(c) for c in fixed]).alias("_first"),
            F.struct(*[F.col(o) for o in order], *[F.col(c) for c in update]).alias("_last"))

    def restamp(df: DataFrame) -> DataFrame:
        return df.select(
            *key,
            F.struct(*[F.col(f"first_{o}").alias(o) for o in order],
                     *[F.col(c) for c in fixed]).alias("_first"),
            F.struct(*[F.col(f"last_{o}").alias(o) for o in order],
                     *[F.col(c) for c in update]).alias("_last"))

    rows = stamp(batch) if target is None else restamp(target).unionByName(stamp(batch))
    merged = rows.groupBy(*key).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return merged.select(
        *key,
        *[F.col("_first")[c].alias(c) for c in fixed],
        *[F.col("_last")[c].alias(c) for c in update],
        *[F.col("_first")[o].alias(f"first_{o}") for o in order],
        *[F.col("_last")[o].alias(f"last_{o}") for o in order],
    )


def build_keyed_table(df: DataFrame, columns: Sequence[str], partition_key: Sequence[str],
                      clustering_key: Sequence[str], order: Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """One row per full key (last write in ``order`` wins), laid out for key lookups.

    Rows are range-partitioned on the full key (partition key first) and
    sorted by it within each task: each partition key's rows stay
    contiguous, a written table keeps tight min/max statistics so a lookup
    reads few row groups, and a partition key holding a large share of the
    rows spans several tasks instead of one.
    """
    full_key = list(partition_key) + list(clustering_key)
    picked = dedupe_by_key(df.select(*columns, *[o for o in order if o not in columns]),
                           full_key, order, keep="last").select(*columns)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (picked.repartitionByRange(n, *[F.col(c) for c in full_key])
            .sortWithinPartitions(*full_key))


def apply_changes(base: DataFrame, changes: DataFrame, key: str, status_col: str,
                  order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Apply one change file: status A or C sets the key's row, D deletes it.

    Within the change file the last line per key (in ``order``) decides.
    Keys of deletions that are not in ``base`` are ignored.
    """
    last = dedupe_by_key(changes.select(key, status_col, *order, *[f for f in fields if f != key]),
                         key, order, keep="last")
    kept = base.select(*fields).join(last.select(key), on=key, how="left_anti")
    upserts = last.where(F.col(status_col).isin("A", "C")).select(*fields)
    return kept.unionByName(upserts)
