"""Writers: Parquet and CSV, plain or partitioned, with explicit save modes.

Partitioned writes range-partition the rows on the partition columns
followed by ``within`` columns (a row key), into an explicit number of
tasks.  Each task then holds a balanced, contiguous slice: a large
partition value is spread over several tasks instead of landing in one,
a task writes into few folders, and every folder gets few files.

Writers refuse to replace an existing path unless ``mode='overwrite'`` is
asked for, so a wrong path never loses data silently.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Unpartitioned Parquet."""
    df.write.mode(mode).parquet(path)


def ranged_for_write(df: DataFrame, by: Sequence[str], within: Sequence[str] = (),
                     tasks: int | None = None) -> DataFrame:
    """Rows range-partitioned on (by, within) into ``tasks`` slices, each sorted by them.

    Rows of one session or user then lie side by side, so their repeated texts
    compress, in the files and when the table is read and moved again.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in list(by) + [w for w in within if w not in by]]
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def sized_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows brought together by a few large partition values, in as many tasks as their size asks for.

    A task's memory then stays the same however large a month or bucket grows.
    """
    return df.hint("rebalance", *by)


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str],
                              mode: str = "errorifexists", within: Sequence[str] = (),
                              tasks: int | None = None, derived: dict[str, Column] | None = None) -> None:
    """Parquet partitioned by columns, written from balanced ranged slices.

    Overwriting replaces the whole table, whatever the session's mode:
    partitions absent from ``df`` go.  ``derived`` columns are added to rows
    that are in their place already, so they are never moved.
    """
    (ranged_for_write(df, by, within, tasks).withColumns(derived or {}).write.mode(mode)
     .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))


# Rows of a lookup table are skipped by groups of this many bytes.
LOOKUP_GROUP_BYTES = 16 << 20


def write_lookup_parquet(df: DataFrame, path: str, key: Sequence[str], mode: str = "errorifexists") -> None:
    """Parquet in the frame's own order, made for finding single keys.

    Small row groups carry Bloom filters on the ``key`` columns, so a lookup
    also skips groups whose least and greatest values enclose its key.
    """
    writer = df.write.mode(mode).option("parquet.block.size", LOOKUP_GROUP_BYTES)
    for name in key:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              null_value: str | None = None) -> None:
    """CSV without (or with) a header; text is written unchanged.

    With ``null_value`` nulls are written as that marker, so a reader
    given the same marker tells null from empty text.
    """
    writer = df.write.mode(mode)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    (writer.option("header", str(header).lower()).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_csv_partitioned(df: DataFrame, path: str, by: Sequence[str],
                          mode: str = "errorifexists", within: Sequence[str] = (),
                          header: bool = False, null_value: str | None = None) -> None:
    """CSV partitioned by columns, written from balanced ranged slices; overwriting replaces it whole."""
    writer = (ranged_for_write(df, by, within).write.mode(mode)
              .option("partitionOverwriteMode", "static").partitionBy(*by))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    (writer.option("header", str(header).lower())
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header and every field quoted; quotes inside are doubled."""
    (df.write.mode(mode).option("header", "true").option("quoteAll", "true")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
