"""Staging: raw records into typed staging columns, by field name or by path.

A staging table is the raw record set with declared column names and
types; values that do not fit their type become null rather than
failing the load (see ``starloom.operators.relational.conform``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.relational import conform

# Staging columns of the activity log and the log field each comes from.
LOG_STAGING_PATHS = {
    "artist": "$.artist", "auth": "$.auth", "first_name": "$.firstName", "gender": "$.gender",
    "item_in_session": "$.itemInSession", "last_name": "$.lastName", "length": "$.length",
    "level": "$.level", "location": "$.location", "method": "$.method", "page": "$.page",
    "registration": "$.registration", "session_id": "$.sessionId", "song": "$.song",
    "status": "$.status", "ts": "$.ts", "user_agent": "$.userAgent", "user_id": "$.userId",
}


def stage_json_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines files into staging columns matched by field name.

    Fields are read as text and then cast, so ``"userId": "39"`` fills a
    number column.
    """
    text = StructType([StructField(name, StringType()) for name in schema.fieldNames()])
    lines = (spark.read.schema(text).option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").json(path))
    return conform(lines, schema)


def stage_json_by_paths(lines: DataFrame, paths: dict[str, str], schema: StructType,
                        text_col: str = "value") -> DataFrame:
    """JSON text lines into staging columns through a column -> JSON path list.

    Every field is extracted as text and then cast to its declared type,
    so a number written as a string (``"userId": "39"``) still loads.
    """
    extracted = lines.select(*[F.get_json_object(F.col(text_col), p).alias(c)
                               for c, p in paths.items()])
    return conform(extracted, schema)


def stage_by_paths(df: DataFrame, paths: dict[str, str], schema: StructType) -> DataFrame:
    """Already-parsed records into staging columns through the same path list.

    Top-level paths ``$.field`` name a column of ``df``; values are cast
    to the declared types.
    """
    picked = df.select(*[F.col(f"`{p[2:]}`").alias(c) for c, p in paths.items()])
    return conform(picked, schema)
