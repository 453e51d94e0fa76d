"""The file-by-file load of the activity log into the music star.

Each log file is committed once, by one row in the load's ledger, and only
rows of committed files belong to the tables.  A load that stops anywhere
therefore goes on at the first file without a commit, and running it again
changes nothing.  Spark prepares the rows of many files at a time, each file
in folders of its own, so a commit is one small append whatever its file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_ts
from starloom.operators.joins import lookup_first_match
from starloom.operators.merge import upsert_columns
from starloom.plans import music
from starloom.schemas import ARTISTS, FILE_LEDGER, FILE_PLAYS, FILE_USERS, SONGS, USERS
from starloom.sinks.files import write_parquet_partitioned
from starloom.sinks.tables import append_record, load_dimension, table_path

FILES_AT_ONCE = 128


def users_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge users' summaries into one row each: first-seen names and gender, last-seen level."""
    first = F.struct(*[F.col(f"first_{o}") for o in music.PLAY_ORDER], "first_name", "last_name", "gender")
    last = F.struct(*[F.col(f"last_{o}") for o in music.PLAY_ORDER], "level")
    merged = summaries.groupBy("user_id").agg(F.min(first).alias("_f"), F.max(last).alias("_l"))
    return merged.select("user_id", "_f.first_name", "_f.last_name", "_f.gender", "_l.level")


class FileLoad:
    """The tables under ``root`` and the ledger of the files loaded into them.

    One load at a time may write to a ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        spark.createDataFrame([], FILE_LEDGER).write.mode("ignore").json(table_path(root, "file_ledger"))

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(FILE_LEDGER).json(table_path(self.root, "file_ledger"))

    def ledger(self) -> DataFrame:
        """One row per loaded file, numbered in load order, with the tables' sizes after its commit."""
        return self._commits().drop("batch")

    def _committed(self, name: str, schema) -> DataFrame:
        """Rows of a table that belong to committed files; prepared rows of other files don't count."""
        rows = self._commits()
        if rows.isEmpty():
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(table_path(self.root, name))
        return found.join(rows.select("batch", "file_no"), ["batch", "file_no"], "left_semi").select(*schema.fieldNames())

    def songplays(self) -> DataFrame:
        """One row per play of the loaded files, with the smallest matching song id and its artist."""
        return self._committed("file_plays", FILE_PLAYS).drop("batch", "file_no")

    def users(self) -> DataFrame:
        """One row per user of the loaded files: names and gender as first seen, level as last seen."""
        return users_from_summaries(self._committed("file_users", FILE_USERS)).select(*USERS.fieldNames())

    def time(self) -> DataFrame:
        """One row per start time of the loaded plays."""
        instants = self.songplays().select(epoch_ms_to_ts("start_time").alias("start_time"))
        return music.dim_time_from_fact(instants)

    def load(self, log: DataFrame, songs: DataFrame, most: int | None = None) -> DataFrame:
        """Load the files of ``log`` that aren't loaded yet, in name order, and return the ledger.

        ``most`` ends the run after that many files.  Songs and artists are
        replaced first, so a play never refers to rows that are still missing.
        """
        load_dimension(music.dim_songs(songs), self.root, "songs", schema=SONGS)
        load_dimension(music.dim_artists(songs), self.root, "artists", schema=ARTISTS)
        log = log.where(F.col("source_file").isNotNull())
        names = log.select("source_file").distinct()
        while most is None or most > 0:
            wanted = FILES_AT_ONCE if most is None else min(most, FILES_AT_ONCE)
            pending = names.join(self._commits(), "source_file", "left_anti").orderBy("source_file").limit(wanted)
            files = [row.source_file for row in pending.collect()]
            if not files:
                break
            for row in self._prepare(log, songs, files):
                self._commit(row)
            most = None if most is None else most - len(files)
        return self.ledger()

    def _commit(self, row: tuple) -> None:
        record = dict(zip(FILE_LEDGER.fieldNames(), row))
        append_record(self.spark, self.root, "file_ledger", f"{record['file_no']:09}", record)

    def _prepare(self, log: DataFrame, songs: DataFrame, files: list[str]) -> list[tuple]:
        """Write the rows of some files, a folder for each, and return the files' ledger rows."""
        last = self._commits().agg(
            F.max("file_no"), F.max("songplays_total"), F.max("users_total"), F.max("batch")
        ).first()
        number, songplays, users, batch = (value or 0 for value in last)
        batch += 1
        numbers = self.spark.createDataFrame(list(zip(files, range(number + 1, number + 1 + len(files)))), "source_file string, file_no int")
        # one row for each of at most FILES_AT_ONCE files
        part = log.where(F.col("source_file").isin(files)).join(F.broadcast(numbers), "source_file")

        known = self._committed("file_users", FILE_USERS).select("user_id")
        looked = lookup_first_match(
            music.plays_by_song(part, [*music.FACT_SOURCE, "file_no"]), music.catalog_by_song(music.catalog_matches(songs)), music.MATCH_KEYS,
            order=["song_id"], take=["song_id", "artist_id"],
        )
        plays = looked.select("file_no", *music.fact_columns(F.col("ts")))
        place = table_path(self.root, "file_plays") + f"/batch={batch}"
        write_parquet_partitioned(plays, place, ["file_no"], mode="overwrite", within=["session_id", "item_in_session"])
        seen = music.users_batch(part, "file_no")
        seen = upsert_columns(None, seen, ["file_no", "user_id"], ["level"], music.PLAY_ORDER)
        place = table_path(self.root, "file_users") + f"/batch={batch}"
        write_parquet_partitioned(seen, place, ["file_no"], mode="overwrite", within=["user_id"])

        events = music.events(part, ["page", "file_no"]).groupBy("file_no").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("page") == "NextSong").alias("plays")
        )
        first = self.spark.read.parquet(place).groupBy("user_id").agg(F.min("file_no").alias("file_no"))
        new = first.join(known, "user_id", "left_anti").groupBy("file_no").agg(F.count(F.lit(1)).alias("new_users"))
        found = {row.file_no: row for row in events.join(new, "file_no", "left").na.fill(0).collect()}
        rows = []
        for number, name in enumerate(files, number + 1):
            row = found[number]
            songplays, users = songplays + row.plays, users + row.new_users
            rows.append((name, number, row.events, row.plays, row.new_users, songplays, users, batch))
        return rows
