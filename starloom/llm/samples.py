"""Labelled documents for fitting, all of them or a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int):
    """Whether crc32 of ``key`` written as text falls in ``fold`` of ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int | None = None, key: str = "doc_id", beside: tuple[str, ...] = ()
) -> DataFrame:
    """Documents with a 0/1 ``label``, as columns (key, text, ``beside``, label); at
    most ``per_class`` of each class if that is given.

    Rows are chosen by the hash of their key, so a rerun picks the same.  A
    key labelled twice takes its greatest label; null labels and keys are
    left out.  The keys of a sample number at most ``2 * per_class``, which bounds
    the broadcast.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(key)
        .agg(F.max(label).cast("int").alias("label"))
    )
    if per_class is None:
        return docs.select(key, "text", *beside).join(known, key)
    chosen = None
    for value in (0, 1):
        one = known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(per_class)
        chosen = one if chosen is None else chosen.unionByName(one)
    return docs.select(key, "text", *beside).join(F.broadcast(chosen), key)
