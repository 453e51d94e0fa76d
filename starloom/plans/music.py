"""Music star: plays, catalog matching, the songplays fact in its four load
variants, and the users, songs, artists and time dimensions.

Inputs are the activity log (``play_log`` schema) and the song catalog
(``song_records`` schema).  A *play* is a log row on page 'NextSong'; an
*event* is identified by (sessionId, itemInSession), and exact repeated
rows of an event count once.

Variants of the fact differ on purpose:

==================  ===========  ==================  =================  ============
builder             unmatched    several matches     start_time         songplay_id
==================  ===========  ==================  =================  ============
fact_plays          kept         one row each        ms timestamp       none
fact_plays_matched  dropped      one row each        whole seconds      0..n-1
fact_plays_lookup   kept         smallest song_id    epoch ms bigint    1..n by time
fact_plays_hashed   kept         one row each        whole seconds      md5
==================  ===========  ==================  =================  ============

``fact_plays_hashed`` compares durations rounded half up to whole seconds.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import hash_key, round_half_up
from starloom.functions.time import calendar_parts, epoch_ms_to_second, epoch_ms_to_ts
from starloom.operators.joins import lookup_first_match, match_on
from starloom.operators.merge import upsert_columns
from starloom.operators.relational import dedupe_by_key, sequence_key

EVENT_KEY = ["sessionId", "itemInSession"]
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]
MATCH_KEYS = [("song", "_match"), ("song_2", "_match_2"), ("_part", "_song_part")]
# The plays of one song are dealt over so many tasks.
SONG_PARTS = 8


# ---------------------------------------------------------------- plays
def events(log: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Log rows with exact repeats removed: one row per (sessionId, itemInSession).

    Rows sharing the event key are exact copies, so a DISTINCT over the
    event key and the ``cols`` a caller needs is exact.  It plans as a hash
    aggregate with a partial, map-side step, and reads only those columns.
    """
    keep = list(EVENT_KEY) + [c for c in (cols or log.columns) if c not in EVENT_KEY]
    return log.select(*keep).distinct()


def plays(log: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Play events: page 'NextSong', one row per event."""
    return events(log.where(F.col("page") == "NextSong"), cols)


def user_plays(log: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Plays of logged-in users (non-empty userId)."""
    wanted = None if cols is None else list(dict.fromkeys(list(cols) + ["userId"]))
    return plays(log, wanted).where(F.col("userId") != "")


# Columns of a play that the songplays facts carry.
FACT_SOURCE = ["ts", "userId", "level", "location", "userAgent"]


# ---------------------------------------------------------------- catalog
def catalog_matches(songs: DataFrame) -> DataFrame:
    """Match rows of the catalog: one per (title, artist_name, duration, song_id).

    A null in any of the three match columns can never match, so such
    rows are left out here.
    """
    return (songs.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                        & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
            .groupBy("title", "artist_name", "duration", "song_id")
            .agg(F.min("artist_id").alias("artist_id")))


def canonical_artist_names(songs: DataFrame) -> DataFrame:
    """Each artist's name as written on its row with the smallest song_id."""
    rows = songs.where(F.col("artist_id").isNotNull()).select("artist_id", "song_id", "artist_name")
    return (dedupe_by_key(rows, "artist_id", ["song_id"], keep="first")
            .select("artist_id", F.col("artist_name").alias("name")))


def song_catalog(songs: DataFrame) -> DataFrame:
    """Song lookup keyed by (title, artist name, duration) giving song and artist ids.

    Songs are joined to artists on artist_id, taking each artist's
    canonical name, so differently cased names on two songs agree.
    """
    keyed = songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    names = canonical_artist_names(songs)
    return (keyed.select("song_id", "title", "duration", "artist_id")
            .join(names, on="artist_id", how="inner")
            .select("title", F.col("name").alias("artist_name"), "duration", "song_id",
                    "artist_id")
            .distinct())


def duplicate_catalog_matches(songs: DataFrame) -> DataFrame:
    """(title, artist_name, duration) triples carried by two or more song ids."""
    return (songs.where(F.col("song_id").isNotNull())
            .groupBy("title", "artist_name", "duration")
            .agg(F.count_distinct("song_id").alias("song_ids"),
                 F.min("song_id").alias("first_song_id"),
                 F.max("song_id").alias("last_song_id"))
            .where(F.col("song_ids") >= 2))


# ---------------------------------------------------------------- matching
def match_plays(plays_df: DataFrame, songs: DataFrame | None, how: str,
           whole_seconds: bool = False, matches: DataFrame | None = None) -> DataFrame:
    """Join plays to catalog match rows on song/artist/length (null never matches).

    ``matches`` is a precomputed ``catalog_matches`` table (for example a
    written copy reused by every micro-batch of a stream); without it the
    match rows are derived from ``songs``.
    """
    cat = (matches if matches is not None else catalog_matches(songs)).select(
        F.col("title").alias("_m_title"), F.col("artist_name").alias("_m_artist"),
        F.col("duration").alias("_m_duration"), "song_id", "artist_id")
    if whole_seconds:
        cat = (cat.withColumn("_m_duration", round_half_up("_m_duration"))
               .select("_m_title", "_m_artist", "_m_duration", "song_id", "artist_id").distinct())
        length: Column = round_half_up(F.col("length"))
    else:
        length = F.col("length")
    cond = ((plays_df["song"] == cat["_m_title"]) & (plays_df["artist"] == cat["_m_artist"])
            & (length == cat["_m_duration"]))
    return plays_df.join(cat, on=cond, how=how).drop("_m_title", "_m_artist", "_m_duration")


def _duration_key(length: str, whole_seconds: bool) -> Column:
    """A duration as text, equal where the numbers are; joins and shuffles treat text alike."""
    return ((round_half_up(length) if whole_seconds else F.col(length)) + F.lit(0.0)).cast("string")


def _song_key(title: str, artist: str, length: str, whole_seconds: bool, names: Sequence[str]) -> list[Column]:
    """Two hashes, 128 bits, that stand for title, artist and duration; null where one of these is."""
    parts = [F.col(title), F.col(artist), _duration_key(length, whole_seconds)]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return [F.when(known, F.xxhash64(F.lit(i), *parts)).alias(name) for i, name in enumerate(names)]


def plays_by_song(log: DataFrame, cols: Sequence[str], whole_seconds: bool = False) -> DataFrame:
    """Play events that lie ready for a join to ``catalog_by_song`` on ``MATCH_KEYS``.

    Copies of an event share song and part, so the shuffle that brings them
    together serves the join too, and a hit's plays still spread over tasks.
    Song, artist and length travel as a short key, ``song`` and ``song_2``.
    """
    keep = dict.fromkeys([*EVENT_KEY, *cols])
    part = F.pmod(F.xxhash64(*EVENT_KEY), F.lit(SONG_PARTS)).alias("_part")
    key = _song_key("song", "artist", "length", whole_seconds, ["song", "song_2"])
    rows = log.where(F.col("page") == "NextSong").select(*keep, *key, part)
    return rows.repartition(*[own for own, _ in MATCH_KEYS]).distinct()


def catalog_by_song(matches: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """The match rows of the catalog, once for every part of a song's plays."""
    key = _song_key("title", "artist_name", "duration", whole_seconds, ["_match", "_match_2"])
    rows = matches.select(*key, "song_id", "artist_id")
    rows = rows.distinct() if whole_seconds else rows
    return rows.withColumn("_song_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SONG_PARTS - 1).cast("bigint"))))


def match_log(log: DataFrame, cols: Sequence[str], songs: DataFrame | None, how: str,
              whole_seconds: bool = False, matches: DataFrame | None = None) -> DataFrame:
    """The log's plays joined to catalog match rows, like ``match_plays``, in one shuffle of the plays."""
    catalog = catalog_by_song(matches if matches is not None else catalog_matches(songs), whole_seconds)
    found = match_on(plays_by_song(log, cols, whole_seconds), catalog, MATCH_KEYS, how)
    return found.drop(*[name for pair in MATCH_KEYS for name in pair])


def fact_columns(start_time: Column) -> list[Column]:
    """The songplays columns of plays that have their song and artist ids."""
    return [start_time.alias("start_time"), F.col("userId").alias("user_id"), "level",
            "song_id", "artist_id", F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"), "location",
            F.col("userAgent").alias("user_agent")]


def fact_plays(log: DataFrame, songs: DataFrame | None, with_hash: bool = False,
               matches: DataFrame | None = None) -> DataFrame:
    """Every play, one row per matching song id; millisecond start time, year and month.

    With ``with_hash`` a ``songplay_id`` (md5 of session and whole-second
    time) is put first, so reruns produce the same ids.
    """
    matched = match_log(log, FACT_SOURCE, songs, "left", matches=matches)
    out = matched.select(*fact_columns(epoch_ms_to_ts("ts")))
    out = out.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    if with_hash:
        out = out.select(play_id().alias("songplay_id"), *out.columns)
    return out


def play_id() -> Column:
    """The md5 id of a songplay, from its session and whole-second time."""
    return hash_key("session_id", F.date_trunc("second", "start_time"))


def fact_plays_matched(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched plays only, whole-second start time, ids 0..n-1."""
    matched = match_log(log, FACT_SOURCE, songs, "inner")
    out = matched.select(*fact_columns(epoch_ms_to_second("ts")))
    return sequence_key(out, ["session_id", "item_in_session", "song_id"], start=0,
                        col_name="songplay_id")


def fact_plays_lookup(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Exactly one row per play: the smallest matching song id, epoch-ms start, ids 1..n by time."""
    cat = catalog_by_song(catalog_matches(songs))
    looked = lookup_first_match(plays_by_song(log, FACT_SOURCE), cat, MATCH_KEYS, order=["song_id"],
                                take=["song_id", "artist_id"])
    out = looked.select(*fact_columns(F.col("ts")), "ts")
    out = out.select("*", F.col("session_id").alias("_s"), F.col("item_in_session").alias("_i"))
    numbered = sequence_key(out, ["ts", "_s", "_i"], start=1, col_name="songplay_id")
    return numbered.drop("ts", "_s", "_i")


def fact_plays_hashed(log: DataFrame, songs: DataFrame | None, matches: DataFrame | None = None) -> DataFrame:
    """Every play, durations compared as whole numbers, whole-second time, md5 ids."""
    matched = match_log(log, FACT_SOURCE, songs, "left", whole_seconds=True, matches=matches)
    out = matched.select(*fact_columns(epoch_ms_to_second("ts")))
    return out.select(hash_key("session_id", "start_time").alias("songplay_id"), *out.columns)


# ---------------------------------------------------------------- dimensions
def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; differing repeats resolve to the smallest (title, artist_id)."""
    rows = songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration")
    return dedupe_by_key(rows, "song_id", ["title", "artist_id"], keep="first")


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id, taken from the artist's row with the smallest song id."""
    rows = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "song_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))
    return dedupe_by_key(rows, "artist_id", ["song_id"], keep="first").drop("song_id")


def _user_columns() -> list:
    return [F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level"]


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) rows among plays; a user may have several."""
    return (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
            .select(*_user_columns()).distinct())


def dim_users_latest(log: DataFrame) -> DataFrame:
    """Each user's row at their latest play (greatest ts, then sessionId, then item)."""
    rows = (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
            .select("userId", *PLAY_ORDER, "firstName", "lastName", "gender", "level"))
    latest = rows.groupBy("userId").agg(
        F.max(F.struct(*PLAY_ORDER, "firstName", "lastName", "gender", "level")).alias("_r"))
    return latest.select(F.col("userId").alias("user_id"), F.col("_r.firstName").alias("first_name"),
                         F.col("_r.lastName").alias("last_name"), F.col("_r.gender").alias("gender"),
                         F.col("_r.level").alias("level"))


def users_batch(log: DataFrame, *beside: str) -> DataFrame:
    """User rows of plays with their order columns (and others ``beside``), ready for ``upsert_columns``."""
    return (log.where((F.col("page") == "NextSong") & (F.col("userId") != ""))
            .select(*beside, F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level", *PLAY_ORDER))


def upsert_users(existing: DataFrame | None, log: DataFrame) -> DataFrame:
    """Upsert a batch of plays into a users state table (with its order columns)."""
    return upsert_columns(existing, users_batch(log), "user_id", update=["level"],
                          order=PLAY_ORDER)


def dim_users_upserted(log: DataFrame) -> DataFrame:
    """Names and gender as first seen, level as last seen, by (ts, sessionId, item)."""
    return upsert_users(None, log).select("user_id", "first_name", "last_name", "gender", "level")


def dim_time(log: DataFrame, whole_seconds: bool = False, convention: str = "sun1") -> DataFrame:
    """One row per distinct play instant with its calendar parts."""
    ts = epoch_ms_to_second("ts") if whole_seconds else epoch_ms_to_ts("ts")
    instants = log.where(F.col("page") == "NextSong").select(ts.alias("start_time")).distinct()
    return instants.where(F.col("start_time").isNotNull()).select(
        "start_time", *calendar_parts("start_time", convention=convention))


def dim_time_from_fact(fact: DataFrame, convention: str = "sun1") -> DataFrame:
    """Time rows for the distinct start times of a songplays fact."""
    return (fact.select("start_time").where(F.col("start_time").isNotNull()).distinct()
            .select("start_time", *calendar_parts("start_time", convention=convention)))
