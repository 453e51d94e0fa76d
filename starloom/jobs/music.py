"""Music jobs: each reads the raw tables under ``data_dir`` and returns one table.

``data_dir`` holds the raw inputs as ``<name>.parquet`` (see
``starloom.schemas.RAW_TABLES``).  Every job reads the tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import music, music_reports, recommendations, song_links
from starloom.session import use_utc
from starloom.sources.files import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "play_log")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def fact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays with every play kept, millisecond start time, year and month."""
    return music.fact_plays(_log(spark, data_dir), _songs(spark, data_dir))


def fact_plays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays only, whole seconds, ids from 0."""
    return music.fact_plays_matched(_log(spark, data_dir), _songs(spark, data_dir))


def fact_plays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play with one catalog lookup, epoch-ms start, ids from 1 in time order."""
    return music.fact_plays_lookup(_log(spark, data_dir), _songs(spark, data_dir))


def fact_plays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays with md5 ids, whole seconds and whole-number duration matching."""
    return music.fact_plays_hashed(_log(spark, data_dir), _songs(spark, data_dir))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension, one row per song id."""
    return music.dim_songs(_songs(spark, data_dir))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension, one row per artist id."""
    return music.dim_artists(_songs(spark, data_dir))


def dim_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as distinct (user, names, gender, level) rows of plays."""
    return music.dim_users_distinct(_log(spark, data_dir))


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at their latest play."""
    return music.dim_users_latest(_log(spark, data_dir))


def dim_users_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by upsert: first-seen names and gender, last-seen level."""
    return music.dim_users_upserted(_log(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension over distinct play instants."""
    return music.dim_time(_log(spark, data_dir))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song lookup by title, artist name and duration."""
    return music.song_catalog(_songs(spark, data_dir))


def duplicate_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog triples carried by several song ids."""
    return music.duplicate_catalog_matches(_songs(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs."""
    return music_reports.top_songs(_log(spark, data_dir), _songs(spark, data_dir), k)


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k artists with most plays, with listeners."""
    return music_reports.top_artists(_log(spark, data_dir), k)


def last_play_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest play time and play count."""
    return music_reports.last_play_per_user(_log(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily listeners and plays, split by level."""
    return music_reports.daily_active_users(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per listening session."""
    return music_reports.session_summary(_log(spark, data_dir))


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription level periods per user."""
    return music_reports.user_level_changes(_log(spark, data_dir))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by weekday and hour."""
    return music_reports.plays_by_hour_weekday(_log(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs without an exact catalog match."""
    return music_reports.unmatched_plays(_log(spark, data_dir), _songs(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and approximate listeners per song and artist."""
    return music_reports.approx_listeners_per_song(_log(spark, data_dir))


def plays_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays widened with user, song, artist and time attributes."""
    return music_reports.plays_star_view(_log(spark, data_dir), _songs(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new listeners who still play songs in later months."""
    return music_reports.listener_retention(_log(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    """Pairs of songs that listeners play in the same session, with their lift."""
    return music_reports.songs_played_together(_log(spark, data_dir), min_sessions)


def recommend_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best songs for each listener that they haven't played yet."""
    return recommendations.recommend_songs(_log(spark, data_dir), _songs(spark, data_dir), k)


def link_plays_to_catalog(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """The catalog song behind every played song, misspelt ones included."""
    return song_links.link_plays_to_catalog(_log(spark, data_dir), _songs(spark, data_dir), max_edits)
