"""Keyed-table jobs over the event CSV export (``play_csv``).

The table builders return one row per full key.  The lookup jobs write the
keyed table they need under the shared work folder and read their key from it;
``starloom.plans.keyed.KeyedTables`` answers further keys from the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import keyed
from starloom.session import new_run_dir
from starloom.sources.files import read_table


def _csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_csv")


def play_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed play lines with an artist, eleven columns, repeats kept."""
    return keyed.typed_extract(_csv(spark, data_dir))


def plays_by_session_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: (session_id, item_in_session) -> artist, song, length."""
    return keyed.plays_by_session_item(_csv(spark, data_dir))


def plays_by_user_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: (user_id; session_id, item_in_session) -> artist, song, names."""
    return keyed.plays_by_user_session(_csv(spark, data_dir))


def users_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed table: (song; user_id) -> names."""
    return keyed.users_by_song(_csv(spark, data_dir))


def _lookup(spark: SparkSession, data_dir: str, name: str, *key) -> DataFrame:
    """Write one keyed table and ask it for a key, by default the smallest."""
    tables = keyed.KeyedTables(spark, new_run_dir(spark, name))
    tables.write(_csv(spark, data_dir), [name])
    return tables.lookup(name, *[k for k in key if k is not None])


def song_at_session_item(spark: SparkSession, data_dir: str, session_id: int | None = None,
                         item_in_session: int | None = None) -> DataFrame:
    """Artist, song and length at one session and item, by default the smallest key."""
    return _lookup(spark, data_dir, "plays_by_session_item", session_id, item_in_session)


def session_playlist(spark: SparkSession, data_dir: str, user_id: int | None = None,
                     session_id: int | None = None) -> DataFrame:
    """The songs of one user's session in item order, by default of the smallest (user_id, session_id)."""
    return _lookup(spark, data_dir, "plays_by_user_session", user_id, session_id)


def listeners_of_song(spark: SparkSession, data_dir: str, song: str | None = None) -> DataFrame:
    """Every user who listened to one song, by default the smallest title."""
    return _lookup(spark, data_dir, "users_by_song", song)


def keyed_play_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the extract and the keyed tables to ``root``, by default a fresh folder; report their row counts."""
    return keyed.build_keyed_tables(spark, _csv(spark, data_dir), root or new_run_dir(spark, "keyed_play_tables"))
