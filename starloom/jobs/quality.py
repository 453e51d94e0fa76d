"""Quality and overview jobs over all raw tables under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import checks, loads
from starloom.schemas import RAW_TABLES
from starloom.session import new_run_dir, use_utc
from starloom.sources.files import read_table


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input table has rows."""
    return checks.not_empty_report(_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of required columns."""
    return checks.not_null_report(_tables(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary keys."""
    return checks.unique_key_report(_tables(spark, data_dir))


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys without a referenced row."""
    return checks.orphan_key_report(_tables(spark, data_dir))


def check_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that do not fit their declared type."""
    return checks.type_violation_report(_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table."""
    return checks.table_row_counts(_tables(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the song catalog in key order."""
    return checks.table_preview(read_table(spark, data_dir, "song_records"), n)


def music_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake star and report, per key, its songplays without a dimension row."""
    use_utc(spark)
    root = new_run_dir(spark, "music_star_integrity")
    loads.lake_music_star(spark, read_table(spark, data_dir, "play_log"), read_table(spark, data_dir, "song_records"),
                          root, song_partitions=("year",))
    return loads.written_integrity(spark, root)
