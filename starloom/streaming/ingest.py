"""Incremental ingestion of activity-log files with Structured Streaming.

Every stream reads JSON-lines log files, plain or gzipped, from a landing
folder with the declared log schema; the file source's checkpoint remembers which files
were processed, so a restart resumes without loss or repeats.  Sinks are
idempotent: each micro-batch writes its own folder (``batch=<id>``) with
overwrite, so a batch replayed after a failure replaces its earlier
attempt instead of adding to it.  Readers of the sink merge the batch
folders with order-independent rules (min/max by event order, or the
newest emitted state per key).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StructField, StructType, TimestampType,
)

from starloom.operators.merge import upsert_columns
from starloom.operators.relational import dedupe_by_key
from starloom.plans import music
from starloom.schemas import PLAY_LOG, SONGPLAYS, USERS
from starloom.sinks.state import StateTable
from starloom.sinks.tables import table_path


# Songplays as written by the ingest sink: the fact columns plus year and month.
SONGPLAYS_PARTITIONED = StructType(SONGPLAYS.fields + [
    StructField("year", IntegerType(), True), StructField("month", IntegerType(), True)])

# Hourly totals read back from the event-time counts.
HOURLY_PLAYS = StructType([
    StructField("hour_start", TimestampType(), True), StructField("plays", LongType(), True),
    StructField("listeners", LongType(), True), StructField("paid_plays", LongType(), True)])


def log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's log files as a stream, read recursively with the log schema."""
    reader = (spark.readStream.schema(PLAY_LOG).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.{json,json.gz}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ---------------------------------------------------------------- songplays + users
def ingest_log_files(spark: SparkSession, landing: str, songs: DataFrame, root: str,
                     checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Process every new log file once: songplays and user summaries per micro-batch.

    Songplays keep every play and exact catalog match with md5 ids and
    millisecond times.  Each batch is also merged into the users table, which
    keeps the times of the names and levels it holds, so a late file cannot
    replace a newer level with an older one.
    """
    # The catalog's match rows are written once and joined by every batch.
    matches_path = f"{table_path(root, 'catalog_matches')}"
    music.catalog_matches(songs).write.mode("overwrite").parquet(matches_path)
    matches = spark.read.parquet(matches_path)

    users = StateTable(spark, root, "users", "user_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # both tables are written from one reading of the files
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        fact = music.fact_plays(batch, None, with_hash=True, matches=matches)
        fact.write.mode("overwrite").parquet(f"{table_path(root, 'songplays')}/batch={batch_id}")
        # merging a replayed batch again changes nothing
        users.merge(music.users_batch(batch), upsert_user_rows)
        batch.unpersist()

    stream = log_stream(spark, landing, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)


def upsert_user_rows(held: DataFrame | None, plays: DataFrame) -> DataFrame:
    """Users with the names and gender of their first play and the level of their last."""
    return upsert_columns(held, plays, "user_id", ["level"], music.PLAY_ORDER)


def _batches(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Every batch folder of a sink table; empty with ``schema`` before the first batch."""
    try:
        return spark.read.parquet(table_path(root, name)).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def songplays_table(spark: SparkSession, root: str) -> DataFrame:
    """All songplays ingested so far (one row per play and match)."""
    # copies of an event are equal in every column
    return _batches(spark, root, "songplays", SONGPLAYS_PARTITIONED).distinct()


def users_table(spark: SparkSession, root: str) -> DataFrame:
    """The users dimension of all files ingested so far."""
    users = StateTable(spark, root, "users", "user_id").read()
    return spark.createDataFrame([], USERS) if users is None else users.select(*USERS.fieldNames())


# ---------------------------------------------------------------- stateful user upsert
def upsert_users_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1) -> None:
    """Keep the users dimension from the log stream with a stateful aggregation.

    The state holds, per user, the first play's names and gender and the
    last play's level together with their (ts, sessionId, itemInSession)
    keys, so events from late files are ordered by event time.  Each
    micro-batch emits the users whose state changed; the sink stores them
    under the batch id and the newest emitted row per user is current.
    """
    plays = log_stream(spark, landing, max_files_per_trigger).where(
        (F.col("page") == "NextSong") & (F.col("userId") != ""))
    first = F.struct(*music.PLAY_ORDER, "firstName", "lastName", "gender")
    last = F.struct(*music.PLAY_ORDER, "level")
    state = plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.min(first).alias("_f"), F.max(last).alias("_l"))
    rows = state.select("user_id", F.col("_f.firstName").alias("first_name"),
                        F.col("_f.lastName").alias("last_name"), F.col("_f.gender").alias("gender"),
                        F.col("_l.level").alias("level"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path(root, 'user_updates')}/batch={batch_id}")

    _run(rows.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """Newest emitted row per user across the update batches."""
    try:
        updates = spark.read.parquet(table_path(root, "user_updates"))
    except AnalysisException:
        return spark.createDataFrame([], USERS)
    return dedupe_by_key(updates, "user_id", ["batch"], keep="last").drop("batch")


# ---------------------------------------------------------------- plays per event-time hour
def plays_per_hour_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          lateness: str = "4 days",
                          max_files_per_trigger: int | None = 1) -> None:
    """Count plays per event-time hour and listener as the log streams in.

    Event time is ts; the watermark allows ``lateness`` (events of files
    delivered up to three days late are counted in their own hour).
    Repeated copies of an event are dropped with watermark-bounded state,
    then plays are counted per (hour, user) in update mode; the sink keeps
    the newest emitted count per (hour, user), and ``plays_per_hour``
    folds those into hourly totals and exact distinct listeners.
    """
    events = (log_stream(spark, landing, max_files_per_trigger)
              .where(F.col("page") == "NextSong")
              .withColumn("event_time", F.timestamp_millis("ts"))
              .withWatermark("event_time", lateness)
              .dropDuplicates(["sessionId", "itemInSession", "event_time"]))
    counts = (events.groupBy(F.window("event_time", "1 hour").alias("w"),
                             F.col("userId").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("plays"),
                   F.count_if(F.col("level") == "paid").alias("paid_plays"))
              .select(F.col("w.start").alias("hour_start"), "user_id", "plays", "paid_plays"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path(root, 'hour_user')}/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly plays, distinct listeners and paid plays from the stream's sink."""
    try:
        rows = spark.read.parquet(table_path(root, "hour_user"))
    except AnalysisException:
        return spark.createDataFrame([], HOURLY_PLAYS)
    current = dedupe_by_key(rows, ["hour_start", "user_id"], ["batch"], keep="last")
    return (current.groupBy("hour_start")
            .agg(F.sum("plays").cast("bigint").alias("plays"),
                 F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id")))
                 .alias("listeners"),
                 F.sum("paid_plays").cast("bigint").alias("paid_plays")))
