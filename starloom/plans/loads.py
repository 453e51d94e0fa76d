"""Music star loads: the lake load, the staged load, the monthly (period)
load and its backfill, and the file-by-file load with per-key rules.

Every load writes under a root folder on shared storage and returns the
songplays it wrote, read back from storage.
"""

from __future__ import annotations

import re
from datetime import date
from functools import reduce
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import check_not_empty, enforce
from starloom.operators.relational import sequence_key
from starloom.plans import music
from starloom.plans.file_loads import FileLoad
from starloom.plans.checks import music_star_integrity
from starloom.schemas import (
    ARTISTS, SONGPLAYS, SONGPLAYS_EPOCH, SONGPLAYS_NUMBERED, SONGS, STAGED_LOG, STAGED_SONGS,
    TIME, USER_LOADS, USERS,
)
from starloom.sinks.files import write_parquet, write_parquet_partitioned
from starloom.sinks.folders import replace_parquet_folders
from starloom.sinks.tables import (
    append_rows, load_dimension, read_table_at, replace_partition,
    reset_tables, table_path,
)
from starloom.sources.files import read_period
from starloom.sources.staging import LOG_STAGING_PATHS, stage_by_paths
from starloom.operators.relational import conform

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "item_in_session", "location", "user_agent"]


def song_rows(songs: DataFrame) -> DataFrame:
    """Distinct song rows of the catalog; an id can have several."""
    return songs.select(*SONGS.fieldNames()).distinct()


def artist_rows(songs: DataFrame) -> DataFrame:
    """Distinct artist rows of the catalog with an id; an id can have several."""
    return songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")).distinct()


# ---------------------------------------------------------------- lake load
def lake_music_star(spark: SparkSession, log: DataFrame, songs: DataFrame, root: str,
                    song_partitions: Sequence[str] = ("year", "artist_id")) -> DataFrame:
    """Write songs (by year, artist_id), artists, users, time and songplays (by year, month).

    Every write overwrites, so a rerun replaces the output instead of
    failing.  Users are each user's row at their latest play; songplays
    keep every play and carry md5 ids.  Songs partitioned by artist make
    one folder per artist and year; for catalogs with millions of artists
    ``song_partitions=("year",)`` keeps the folder count small.
    """
    replace = "overwrite"
    replace_parquet_folders(song_rows(songs), table_path(root, "songs"), song_partitions,
                            within=["artist_id", "song_id"])
    write_parquet(artist_rows(songs), table_path(root, "artists"), mode=replace)
    write_parquet(music.dim_users_latest(log), table_path(root, "users"), mode=replace)
    write_parquet_partitioned(music.dim_time(log), table_path(root, "time"), ["year", "month"],
                              mode=replace, within=["start_time"])
    write_parquet_partitioned(music.fact_plays(log, songs), table_path(root, "songplays"), ["year", "month"],
                              mode=replace, within=["start_time", "session_id", "item_in_session"],
                              derived={"songplay_id": music.play_id()})
    return spark.read.parquet(table_path(root, "songplays")).select(*FACT_COLUMNS, "year", "month")


# ---------------------------------------------------------------- staged load
def staged_log_as_raw(staged: DataFrame) -> DataFrame:
    """Staging columns back under the log's field names, for the shared builders."""
    return staged.select(*[F.col(c).alias(p[2:]) for c, p in LOG_STAGING_PATHS.items()])


def staged_music_star(spark: SparkSession, log: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Stage, recreate the star tables, then insert plays and dimension rows.

    Songplays keep matched plays only, whole-second times, ids 0..n-1;
    users are distinct (user, names, gender, level) rows of plays; songs
    and artists skip null ids; time rows come from the inserted plays.
    """
    staged_log = stage_by_paths(log, LOG_STAGING_PATHS, STAGED_LOG)
    staged_songs = conform(songs, STAGED_SONGS)
    specs = {"songplays": SONGPLAYS_NUMBERED, "users": USERS, "songs": SONGS,
             "artists": ARTISTS, "time": TIME}
    reset_tables(spark, specs, root)
    raw_log = staged_log_as_raw(staged_log)
    append_rows(music.fact_plays_matched(raw_log, staged_songs), root, "songplays",
                SONGPLAYS_NUMBERED)
    append_rows(music.dim_users_distinct(raw_log), root, "users", USERS)
    append_rows(song_rows(staged_songs), root, "songs", SONGS)
    append_rows(artist_rows(staged_songs), root, "artists", ARTISTS)
    inserted = read_table_at(spark, root, "songplays", SONGPLAYS_NUMBERED)
    append_rows(music.dim_time_from_fact(inserted, convention="sun0"), root, "time", TIME)
    return read_table_at(spark, root, "songplays", SONGPLAYS_NUMBERED)


# ---------------------------------------------------------------- checks of a written star
def written_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension table under ``root``: rows, distinct keys, smallest and greatest key as text."""
    keys = {"songs": F.col("song_id"), "artists": F.col("artist_id"), "users": F.col("user_id"),
            "time": F.date_format("start_time", "yyyy-MM-dd HH:mm:ss.SSS")}
    parts = [read_table_at(spark, root, name).select(key.alias("key")).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("key").alias("key_count"),
        F.min("key").alias("first_key"), F.max("key").alias("last_key"))
        .select(F.lit(name).alias("table_name"), "*") for name, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def written_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Songplays under ``root`` whose key has no row in the dimension tables beside them, per key."""
    tables = [read_table_at(spark, root, name) for name in ("songplays", "songs", "artists", "users")]
    return music_star_integrity(*tables)


def written_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all dimension tables under ``root`` in one frame; columns a table lacks are null."""
    specs = {"users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}
    parts = [read_table_at(spark, root, name, schema).select(F.lit(name).alias("table_name"), "*")
             for name, schema in specs.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("table_name", *USERS.fieldNames(), "song_id", "title", "artist_id", "year", "duration",
                       "name", "location", "latitude", "longitude", "start_time", "hour", "day", "week",
                       "month", "weekday")


# ---------------------------------------------------------------- period load
def period_of(run_date: date | str) -> str:
    d = date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return f"{d.year:04d}-{d.month:02d}"


def latest_users(rows: DataFrame) -> DataFrame:
    """Each user's row at their latest play, with the columns that order plays; rows may be merged again."""
    others = [c for c in USERS.fieldNames() if c != "user_id"]
    latest = rows.groupBy("user_id").agg(F.max(F.struct(*music.PLAY_ORDER, *others)).alias("_r"))
    return latest.select("user_id", "_r.*")


def users_by_load(spark: SparkSession, root: str) -> DataFrame:
    """The users table after each monthly load under ``root``, told apart by load_month."""
    try:
        return spark.read.schema(USER_LOADS).parquet(table_path(root, "user_loads"))
    except AnalysisException:  # nothing loaded yet
        return spark.createDataFrame([], USER_LOADS)


def refresh_period_users(spark: SparkSession, root: str, period: str) -> None:
    """Bring the users tables of the loads of ``period`` and later months up to date.

    The users after a load are those of the load before it merged with the
    month's own, so no load reads an earlier month's log files.  A month
    loaded again, or late, changes the tables of the months after it too.
    """
    known = sorted(row.load_month for row in users_by_load(spark, root).select("load_month").distinct().collect())
    earlier = [p for p in known if p < period]
    before = spark.read.parquet(f"{table_path(root, 'user_loads')}/load_month={earlier[-1]}") if earlier else None
    for month in [period, *[p for p in known if p > period]]:
        own = spark.read.parquet(f"{table_path(root, 'user_periods')}/period={month}")
        merged = latest_users(own if before is None else before.unionByName(own))
        before = replace_partition(merged, root, "user_loads", "load_month", month)


def period_music_load(spark: SparkSession, log: DataFrame, songs: DataFrame, root: str,
                      run_date: date | str, gate: bool = True,
                      refresh_dimensions: bool = True, matches: DataFrame | None = None) -> DataFrame:
    """Load one month of log files: replace that month's songplays, refresh dimensions, gate.

    The month is chosen by the log file's folder, so a late event belongs
    to its file's month.  Songplays, the per-month user summaries and time
    rows are stored partitioned by that month and each run replaces only
    its own partition, with nothing if the month has no files any more, so
    rerunning a month, or loading months in any order, leaves the same
    tables.  Songs and artists are truncated
    and reloaded.  The gate fails the run when any star table is empty.
    ``matches`` are the catalog's match rows, if they are at hand.
    """
    period = period_of(run_date)
    month = read_period(log, run_date)
    fact = replace_partition(music.fact_plays_hashed(month, songs, matches), root, "songplays", "period", period)
    replace_partition(latest_users(music.users_batch(month)), root, "user_periods", "period", period)
    replace_partition(music.dim_time_from_fact(fact, convention="sun0"), root, "time_periods", "period", period)
    refresh_period_users(spark, root, period)
    if refresh_dimensions:
        refresh_music_dimensions(spark, songs, root)
    if gate:
        gate_music_star(spark, root)
    return fact.select(*FACT_COLUMNS)


def refresh_music_dimensions(spark: SparkSession, songs: DataFrame, root: str) -> None:
    """Reload songs and artists from the catalog, users and time from every month's rows.

    An instant that late files bring in a second month is one row of ``time``.
    """
    load_dimension(music.dim_songs(songs), root, "songs", schema=SONGS)
    load_dimension(music.dim_artists(songs), root, "artists", schema=ARTISTS)
    users = latest_users(spark.read.parquet(table_path(root, "user_periods")))
    load_dimension(users, root, "users", schema=USERS)
    times = spark.read.parquet(table_path(root, "time_periods")).drop("period").distinct()
    load_dimension(times, root, "time")


def gate_music_star(spark: SparkSession, root: str) -> None:
    """Fail when any table of the monthly-loaded star is empty."""
    star = {
        "songplays": spark.read.parquet(table_path(root, "songplays")),
        "users": read_table_at(spark, root, "users"),
        "songs": read_table_at(spark, root, "songs"),
        "artists": read_table_at(spark, root, "artists"),
        "time": read_table_at(spark, root, "time"),
    }
    enforce(check_not_empty(star))


def log_periods(log: DataFrame, template: str = "log_data/{year:04d}/{month:02d}/") -> list[str]:
    """The distinct 'YYYY-MM' folders of the log files, oldest first (a few values).

    Fails when rows lie outside the folders that ``template`` names, since
    no monthly load would ever read them.
    """
    sample = template.format(year=1111, month=22)
    pattern = "^" + re.escape(sample).replace("1111", r"(\d{4})").replace("22", r"(\d{2})")
    year, month = (F.regexp_extract("source_file", pattern, i) for i in (1, 2))
    found = log.groupBy(F.concat_ws("-", year, month).alias("p")).count().collect()
    outside = sum(r["count"] for r in found if r["p"] in ("", "-"))
    if outside:
        raise ValueError(f"{outside} log rows are in no folder of the form {template}")
    return sorted(r["p"] for r in found)


def backfill_play_months(spark: SparkSession, log: DataFrame, songs: DataFrame,
                         root: str) -> DataFrame:
    """Run the monthly load for every month of the log, oldest first; return all songplays.

    Each month replaces only its own songplays, user-summary and time
    partitions; the dimensions are refreshed and the star gated once, after
    the last month, since every month's refresh would rebuild the same
    tables.  The catalog's match rows are written once for all months.
    """
    periods = log_periods(log)
    if not periods:
        return spark.createDataFrame([], SONGPLAYS)
    load_dimension(music.catalog_matches(songs), root, "catalog_matches")
    matches = read_table_at(spark, root, "catalog_matches")
    for period in periods:
        period_music_load(spark, log, songs, root, f"{period}-01", gate=False,
                          refresh_dimensions=False, matches=matches)
    refresh_music_dimensions(spark, songs, root)
    gate_music_star(spark, root)
    return spark.read.parquet(table_path(root, "songplays")).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- file-by-file load
def rowwise_music_load(spark: SparkSession, log: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Load the log file by file with per-key rules, committing after each file; return the songplays.

    Songs and artists take the first row per id, users keep names and gender
    as first seen and take the latest level, and every play looks up the
    smallest matching song id.  Files loaded under ``root`` before are not
    read again.  Play ids 1..n follow (ts, sessionId, itemInSession) over all
    plays, whatever the order in which their files came.
    """
    load = FileLoad(spark, root)
    load.load(log, songs)
    load_dimension(load.users(), root, "users", schema=USERS)
    load_dimension(load.time(), root, "time", schema=TIME)
    numbered = sequence_key(load.songplays().withColumn("_ts", F.col("start_time")),
                            ["_ts", "session_id", "item_in_session"], start=1, col_name="songplay_id")
    load_dimension(numbered, root, "songplays", schema=SONGPLAYS_EPOCH)
    return read_table_at(spark, root, "songplays", SONGPLAYS_EPOCH)


# ---------------------------------------------------------------- one entry for every variant
MUSIC_LOADS = ("lake", "staged", "monthly", "files")


def build_music_star(spark: SparkSession, log: DataFrame, songs: DataFrame, root: str,
                     variant: str = "lake", run_date: date | str | None = None) -> DataFrame:
    """Build the music star with one of the load variants; return its songplays.

    ``lake``: partitioned Parquet, every play kept; ``staged``: typed
    staging and recreated tables, matched plays only; ``monthly``: one
    month (``run_date``) replacing its own partition, gated; ``files``:
    file by file with per-key rules.
    """
    if variant == "lake":
        return lake_music_star(spark, log, songs, root)
    if variant == "staged":
        return staged_music_star(spark, log, songs, root)
    if variant == "monthly":
        if run_date is None:
            raise ValueError("the monthly load needs a run_date")
        return period_music_load(spark, log, songs, root, run_date)
    if variant == "files":
        return rowwise_music_load(spark, log, songs, root)
    raise ValueError(f"unknown variant {variant!r}; use one of {MUSIC_LOADS}")
