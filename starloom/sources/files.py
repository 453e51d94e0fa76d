"""Typed readers for the raw inputs.

Every reader takes a declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into it.
"""

from __future__ import annotations

import re
from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.schemas import RAW_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_json_tree(spark: SparkSession, path: str, schema: StructType,
                   glob: str = "*.json", with_file: str | None = None) -> DataFrame:
    """Every JSON-lines file matching ``glob`` anywhere under ``path``.

    With ``with_file`` the file's path relative to ``path`` is added as a
    column of that name.
    """
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).json(path))
    if with_file:
        # one folder can be written with and without its host: hdfs:///x, hdfs://host/x
        place = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
        root = re.sub(place, "", path).rstrip("/") + "/"
        df = df.withColumn(with_file, F.substring_index(F.regexp_replace(F.col("_metadata.file_path"), place, ""), root, -1))
    return df


def read_csv_files(spark: SparkSession, path: str, schema: StructType,
                   glob: str = "*.csv", arrival: bool = False) -> DataFrame:
    """Daily CSV files with a header row and doubled-quote escapes.

    Empty fields stay "" and surrounding spaces are kept, so text passes
    through unchanged.  With ``arrival``, source_file and line_no tell where a
    row comes from; line numbers rise within a file but may leave gaps.
    """
    rows = (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("multiLine", "true").option("emptyValue", "").option("nullValue", None)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).csv(path))
    if arrival:
        # a file with line breaks in its fields is read by one task, in order
        rows = rows.select("*", F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line_no"))
    return rows.na.fill("")


# A character that Unicode keeps out of texts, for quoted empty fields while a file is read.
QUOTED_EMPTY = "\ufdd0"


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str],
                   sep: str = ",") -> DataFrame:
    """Headerless CSV, every field text, named by position.

    Text comes through unchanged.  A field with nothing in it is null, one
    with just a pair of quotes is "".  As quoted fields may hold line breaks,
    every file is read by one task.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    rows = (spark.read.schema(schema).option("header", "false").option("sep", sep)
            .option("escape", '"').option("multiLine", "true").option("lineSep", "\n")
            .option("emptyValue", QUOTED_EMPTY).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return rows.na.replace(QUOTED_EMPTY, "")


def dictionary_names(spark: SparkSession, dictionary_path: str,
                     column: str = "Data item ") -> list[str]:
    """Column names from a data dictionary (TSV with a header), in file order.

    Each entry is trimmed, lower-cased, and spaces and '/' become '_'.
    The dictionary has one row per field, so collecting it is bounded by
    the width of the described file.
    """
    rows = (spark.read.option("header", "true").option("sep", "\t").csv(dictionary_path)
            .select(F.col(f"`{column}`").alias("name")).collect())
    return [re.sub(r"[ /]", "_", r["name"].strip().lower()) for r in rows if r["name"]]


def read_csv_with_dictionary(spark: SparkSession, path: str, dictionary_path: str) -> DataFrame:
    """Headerless CSV named by its data dictionary."""
    return read_csv_named(spark, path, dictionary_names(spark, dictionary_path))


def period_prefix(run_date: date | str, template: str = "log_data/{year:04d}/{month:02d}/") -> str:
    """The folder prefix of a run date's year and month."""
    d = date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return template.format(year=d.year, month=d.month)


def read_period(log: DataFrame, run_date: date | str, file_col: str = "source_file",
                template: str = "log_data/{year:04d}/{month:02d}/") -> DataFrame:
    """Rows whose source file lies under the run date's year/month folder.

    ``startswith`` on the file column is pushed into the scan as a string
    prefix filter.
    """
    return log.where(F.col(file_col).startswith(period_prefix(run_date, template)))
