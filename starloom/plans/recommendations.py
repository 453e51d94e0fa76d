"""Songs for each listener that they haven't played yet, learned from what is played in the same sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.relational import sequence_key
from starloom.plans.music_reports import song_pairs
from starloom.session import new_run_dir

SONG = ["song", "artist"]


def numbered_plays(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The songs played, numbered in (song, artist) order, and who played which number in which session."""
    spark, played = log.sparkSession, log.where("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL")
    names = sequence_key(played.select(*SONG).distinct(), SONG, col_name="no")
    path = new_run_dir(spark, "heard")
    played.select("sessionId", F.col("userId").alias("user_id"), *SONG).join(names, SONG).select("sessionId", "user_id", "no").write.parquet(path)
    return names, spark.read.parquet(path)


def song_partners(pairs: DataFrame, ranked: DataFrame, sessions: int, most: int, prior: float) -> DataFrame:
    """Each song's ``most`` partners by how often they join it beyond chance: no, other, gain, share (the partner's)."""
    for side in "ab":
        pairs = pairs.join(ranked.select(F.col("no").alias(side), (-F.col("less")).alias(f"sessions_{side}"), F.col("share").alias(f"share_{side}")), side)
    both = [
        pairs.select(F.col(own).alias("no"), F.col(other).alias("other"), "sessions_together", F.col(f"sessions_{own}").alias("own"),
                     F.col(f"sessions_{other}").alias("others"), F.col(f"share_{other}").alias("share"))
        for own, other in ("ab", "ba")
    ]
    beyond = F.col("sessions_together") - F.col("own") * F.col("others") / F.lit(float(sessions))
    found = both[0].unionByName(both[1]).withColumn("gain", beyond / (F.col("own") + prior)).where("gain > 0")
    best = Window.partitionBy("no").orderBy(F.desc("gain"), "other")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select("no", "other", "gain", "share")


def recommend_songs(log: DataFrame, songs: DataFrame, k: int = 10, partners: int = 50, prior: float = 100.0) -> DataFrame:
    """The ``k`` best unplayed songs of every listener: user_id, rank, song, artist, song_id, score.

    A song scores its share of all sessions, plus what it gains from being a
    partner of the songs that the listener played.  ``prior`` is the number of
    sessions at which a song's own partners count as much as the general
    taste.  Candidates are partners, and as many of the most played songs
    as the listener can have played and ``k`` more, so their number grows with
    the plays and not with listeners times songs.  song_id is the smallest that
    the catalog has for the title and artist.

    Songs go by number until the end.  A song's partners travel to its
    listeners as one list, in song order, so that equal lists lie side by side
    and compress; a listener's candidates only come apart where they are added up.
    """
    names, heard = numbered_plays(log)
    sessions = max(1, heard.select("sessionId").distinct().count())
    together = heard.select("sessionId", "no").distinct()
    counts = together.groupBy("no").agg((-F.count(F.lit(1))).alias("less"))
    ranked = sequence_key(counts, ["less", "no"], col_name="place").withColumn("share", -F.col("less") / F.lit(float(sessions)))
    # a pair that met once may have met by chance
    pairs = song_pairs(together.join(ranked.where("less <= -2").select("no"), "no")).where("sessions_together >= 2")
    partner = song_partners(pairs, ranked, sessions, partners, prior)
    # the song itself has no gain, which marks it as played
    itself = ranked.select("no", F.col("no").alias("other"), F.lit(None).cast("double").alias("gain"), "share")
    lists = partner.unionByName(itself).groupBy("no").agg(F.collect_list(F.struct("other", "gain", "share")).alias("found"))

    plays = heard.where("user_id != ''").select("user_id", "no").distinct()
    gained = plays.hint("merge").join(lists, "no").select("user_id", "found.other", "found.gain", "found.share")
    weight = F.sum(F.lit(prior) / (prior - F.col("less")))
    listeners = plays.join(ranked, "no").groupBy("user_id").agg(F.count(F.lit(1)).alias("played"), weight.alias("weight"))
    popular = listeners.select("user_id", F.explode(F.sequence(F.lit(1), F.col("played") + k)).alias("place")).join(ranked, "place")
    popular = popular.select("user_id", F.array("no").alias("other"), F.array(F.lit(0.0)).alias("gain"), F.array("share").alias("share"))

    found = gained.unionByName(popular).repartition("user_id").select("user_id", F.inline(F.arrays_zip("other", "gain", "share")))
    found = found.groupBy("user_id", F.col("other").alias("no")).agg(
        F.sum("gain").alias("gain"), F.max("share").alias("share"), F.bool_or(F.col("gain").isNull()).alias("known"))
    found = found.where("NOT known").join(listeners.select("user_id", "weight"), "user_id")
    found = found.withColumn("score", F.round(F.col("share") * F.col("weight") + F.col("gain"), 9))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "no")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "no")
    ids = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(F.min("song_id").alias("song_id"))
    return top.join(ids, SONG, "left").select("user_id", "rank", *SONG, "song_id", "score")
