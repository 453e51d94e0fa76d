"""Table load modes: reset, append, truncate-and-insert, period overwrite,
versioned commits and delivery over JDBC.

Tables live as Parquet folders under a root folder (on shared storage).
A Parquet folder cannot be updated in place, and overwriting a folder
that the same plan reads fails, so merges are written as a new version
folder and readers switch to it (``switch_table``).
"""

from __future__ import annotations

import json
import uuid
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.relational import conform
from starloom.sinks.files import sized_for_write


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def reset_tables(spark: SparkSession, specs: dict[str, StructType], root: str,
                 database: str | None = None, drop: bool = True) -> None:
    """Drop (when asked) and create empty tables with declared schemas.

    Each table is an external Parquet table at ``<root>/<name>``.  With a
    ``database`` the tables are also registered in the session catalog
    under that namespace, so they can be queried by name.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in specs.items():
        path = table_path(root, name)
        spark.createDataFrame([], schema).write.mode("overwrite" if drop else "ignore").parquet(path)
        if database:
            if drop:
                spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet",
                                      schema=schema)


def read_table_at(spark: SparkSession, root: str, name: str,
                  schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def append_rows(df: DataFrame, root: str, name: str, schema: StructType | None = None) -> None:
    """Append a result to a table, columns matched by name, without deduplication."""
    cols = schema.fieldNames() if schema is not None else df.columns
    df.select(*cols).write.mode("append").parquet(table_path(root, name))


def load_dimension(df: DataFrame, root: str, name: str, append_only: bool = False,
                   schema: StructType | None = None) -> None:
    """Truncate then insert (the default), or only append."""
    cols = schema.fieldNames() if schema is not None else df.columns
    mode = "append" if append_only else "overwrite"
    df.select(*cols).write.mode(mode).parquet(table_path(root, name))


def overwrite_partitions(df: DataFrame, root: str, name: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Other partitions of the table are left untouched, so loading one
    period twice gives the same table.
    """
    (sized_for_write(df, by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by)
     .parquet(table_path(root, name)))


def replace_partition(df: DataFrame, root: str, name: str, column: str, value: str) -> DataFrame:
    """Replace one partition of a table, also when ``df`` has no rows, and return it as written."""
    path = f"{table_path(root, name)}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def commit_version(df: DataFrame, root: str, name: str, version: int | str) -> str:
    """Write the next version of a table to its own folder and return that path.

    Rewriting the same version (a replayed batch) overwrites only that
    folder, so a replay is harmless.
    """
    path = f"{table_path(root, name)}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def table_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The versions that ``switch_table`` wrote: number, version, label."""
    schema = "number bigint, version string, label string"
    try:
        return spark.read.schema(schema).parquet(f"{table_path(root, name)}_versions")
    except AnalysisException:  # no version yet
        return spark.createDataFrame([], schema)


def current_table(spark: SparkSession, root: str, name: str, label: str | None = None) -> DataFrame:
    """The version of a table that ``switch_table`` last made current, in all or under a label."""
    switches = table_versions(spark, root, name)
    if label is not None:
        switches = switches.where(F.col("label") == label)
    version = switches.agg(F.max_by("version", "number")).first()[0]
    if version is None:
        raise ValueError(f"{name} has no version{'' if label is None else f' {label!r}'}")
    return spark.read.parquet(f"{table_path(root, name)}/v={version}")


def switch_table(df: DataFrame, root: str, name: str, number: int, label: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of a table, then make it the current one and return it.

    ``number`` must be above that of earlier switches.  The old version stays
    readable, also by its ``label``, so ``df`` may be derived from it, and a run
    that stops before the switch changes nothing for readers.
    """
    spark, version = df.sparkSession, f"{number}-{uuid.uuid4().hex[:12]}"
    commit_version(df, root, name, version)
    switch = spark.range(1).select(
        F.lit(number).cast("bigint").alias("number"), F.lit(version).alias("version"), F.lit(label).cast("string").alias("label"))
    switch.write.mode("append").parquet(f"{table_path(root, name)}_versions")
    return current_table(spark, root, name)


def append_record(spark: SparkSession, root: str, name: str, key: str, record: dict) -> None:
    """Add one record to a table of JSON files, which readers see whole or not at all.

    Takes a file operation, not a job, so it suits logs of many small commits.
    ``key`` names the record's file; a key that exists already fails.
    """
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, target = paths(f"{table_path(root, name)}/.{key}"), paths(f"{table_path(root, name)}/{key}.json")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(target.toString())
    out = files.create(draft, True)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    if not files.rename(draft, target):
        raise OSError(f"{target.toString()} could not be written")


def publish_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                 properties: dict[str, str] | None = None,
                 partitions: int | None = None) -> None:
    """Deliver a finished table to a SQL database table, replacing or appending.

    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def load_csv_into(spark: SparkSession, path: str, schema: StructType, root: str, name: str,
                  header: bool = True, null_value: str | None = None, append: bool = True) -> DataFrame:
    """Bulk-load CSV part files into a typed table, columns matched by header name.

    Values that do not fit their declared type become null.  Quoted fields
    may hold line breaks, so every file is read by one task.  Returns the
    loaded table.
    """
    reader = (spark.read.option("header", str(header).lower()).option("escape", '"').option("multiLine", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    files = reader.csv(path)
    load_dimension(conform(files, schema), root, name, append_only=append, schema=schema)
    return read_table_at(spark, root, name, schema)


def load_parquet_into(spark: SparkSession, sources: dict[str, str], schemas: dict[str, StructType],
                      root: str, append: bool = True) -> dict[str, DataFrame]:
    """Bulk-load Parquet folders into typed tables: ``{table: path}``, matched by column name."""
    out = {}
    for name, path in sources.items():
        load_dimension(conform(spark.read.parquet(path), schemas[name]), root, name,
                       append_only=append, schema=schemas[name])
        out[name] = read_table_at(spark, root, name, schemas[name])
    return out
