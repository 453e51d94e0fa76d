"""Keyed query tables from the event CSV export.

The export is typed into an extract of plays that have an artist, and the
extract is turned into one table per question, each with one row per full
key.  A repeated key keeps its latest line in arrival order, which is the
source file name and then the line number within it.  Tables are laid out
range-partitioned by their partition key and sorted by the full key, so
a written table answers a key lookup from few row groups.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import build_keyed_table
from starloom.operators.relational import row_counts
from starloom.sinks.files import write_csv_quoted, write_lookup_parquet
from starloom.sources.files import read_csv_files

ARRIVAL = ["source_file", "line_no"]


def typed_extract(csv: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Export lines whose artist is neither "" nor null, in eleven typed columns.

    itemInSession becomes an int, sessionId and userId bigints, length a
    float; text passes through as is.  Repeated lines stay repeated.
    """
    rows = csv.where(F.col("artist") != "")
    cols = [
        F.col("artist"), F.col("firstName").alias("first_name"), F.col("gender"),
        F.btrim("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.btrim("length").try_cast("float").alias("length"),
        F.col("level"), F.col("location"),
        F.btrim("sessionId").try_cast("bigint").alias("session_id"),
        F.col("song"),
        F.btrim("userId").try_cast("bigint").alias("user_id"),
    ]
    return rows.select(*cols, *ARRIVAL) if keep_arrival else rows.select(*cols)


def plays_by_session_item(csv: DataFrame) -> DataFrame:
    """Artist, song and length per (session_id, item_in_session)."""
    return build_keyed_table(typed_extract(csv, keep_arrival=True),
                             ["session_id", "item_in_session", "artist", "song", "length"],
                             ["session_id", "item_in_session"], [], ARRIVAL)


def plays_by_user_session(csv: DataFrame) -> DataFrame:
    """Artist, song and user name per (user_id; session_id, item_in_session)."""
    return build_keyed_table(typed_extract(csv, keep_arrival=True),
                             ["user_id", "session_id", "item_in_session", "artist", "song",
                              "first_name", "last_name"],
                             ["user_id"], ["session_id", "item_in_session"], ARRIVAL)


def users_by_song(csv: DataFrame) -> DataFrame:
    """User names per (song; user_id); repeat listens collapse to one row."""
    return build_keyed_table(typed_extract(csv, keep_arrival=True),
                             ["song", "user_id", "first_name", "last_name"],
                             ["song"], ["user_id"], ARRIVAL)


def song_at_session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Full-key lookup on ``plays_by_session_item``: zero or one row."""
    return (table.where((F.col("session_id") == F.lit(session_id).cast("bigint"))
                        & (F.col("item_in_session") == F.lit(item_in_session).cast("int")))
            .select("artist", "song", "length"))


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Key-prefix lookup on ``plays_by_user_session``, in item order."""
    return (table.where((F.col("user_id") == F.lit(user_id).cast("bigint"))
                        & (F.col("session_id") == F.lit(session_id).cast("bigint")))
            .select("item_in_session", "artist", "song", "first_name", "last_name")
            .orderBy("item_in_session"))


def listeners_of_song(table: DataFrame, song: str) -> DataFrame:
    """Partition lookup on ``users_by_song``: one row per listener."""
    return table.where(F.col("song") == F.lit(song)).select("user_id", "first_name", "last_name")


# Each keyed table's builder and the columns that its lookup asks for.
TABLES = {
    "plays_by_session_item": (plays_by_session_item, ["session_id", "item_in_session"]),
    "plays_by_user_session": (plays_by_user_session, ["user_id", "session_id"]),
    "users_by_song": (users_by_song, ["song"]),
}


class KeyedTables:
    """The keyed tables written under ``root``, which answer the lookups by themselves."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, csv: DataFrame, names: Sequence[str] = tuple(TABLES)) -> None:
        """Build the named tables from export lines and write them, sorted and with Bloom filters on their keys."""
        for name in names:
            build, key = TABLES[name]
            write_lookup_parquet(build(csv), f"{self.root}/{name}", key)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def first_key(self, name: str) -> Row | None:
        """The smallest key of a table that can be asked for."""
        key = TABLES[name][1]
        return self.table(name).select(*key).where(F.col(key[0]).isNotNull()).orderBy(*[F.col(k).asc_nulls_last() for k in key]).first()

    def lookup(self, name: str, *key) -> DataFrame:
        """The answer for one key; without one, for the smallest that the table holds (none in an empty table)."""
        find = {"plays_by_session_item": song_at_session_item, "plays_by_user_session": session_playlist,
                "users_by_song": listeners_of_song}[name]
        return find(self.table(name), *(key or self.first_key(name) or [None] * len(TABLES[name][1])))


def build_keyed_tables(spark: SparkSession, csv: DataFrame, root: str) -> DataFrame:
    """Write the extract (quoted CSV) and the three keyed tables under ``root``; report their row counts.

    The run fails when a written table doesn't answer a lookup of its own first key.
    """
    write_csv_quoted(typed_extract(csv), f"{root}/play_extract")
    tables = KeyedTables(spark, root)
    tables.write(csv)
    for name in TABLES:
        if tables.first_key(name) and tables.lookup(name).isEmpty():
            raise ValueError(f"{name} doesn't find its first key")
    extract = read_csv_files(spark, f"{root}/play_extract", typed_extract(csv).schema)
    return row_counts({"play_extract": extract} | {name: tables.table(name) for name in TABLES})
