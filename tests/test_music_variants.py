"""The songplays variants disagree exactly where they are meant to (hand-built rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import music
from starloom.schemas import PLAY_LOG, SONG_RECORDS


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up catalog and plays for the test.
    songs = spark.createDataFrame([
        ("SO1", 1, "Hit", "AR1", "Band", "", None, None, 200.0, 0),
        ("SO2", 1, "Twin", "AR2", "Duo", "", None, None, 150.0, 1999),
        ("SO3", 1, "Twin", "AR2", "Duo", "", None, None, 150.0, 1999),
        ("SO4", 1, "Long", "AR3", "Solo", "", None, None, 218.6, 0),
        ("SO5", 1, "Hit", None, "Band", "", None, None, 200.0, 0),
    ], SONG_RECORDS)

    def play(session, item, ts, song, artist, length, level="free", user="7"):
        return (artist, "Logged In", "Ann", "F", item, "Lee", length, level, "Town", "PUT",
                "NextSong", 1.0, session, song, 200, ts, "agent", user,
                "log_data/2018/11/2018-11-25-events.json")

    base = 1543104000000  # 2018-11-25 00:00:00 UTC, a Sunday
    log = spark.createDataFrame([
        play(1, 0, base, "Hit", "Band", 200.0),
        play(1, 0, base, "Hit", "Band", 200.0),            # exact copy
        play(1, 1, base + 400, "Twin", "Duo", 150.0),       # same second as item 0
        play(1, 2, base + 5000, "Long", "Solo", 218.9),     # equal only when rounded
        play(1, 3, base + 6000, "Gone", "Nobody", 10.0),    # a miss
        play(1, 4, base + 7000, None, "Band", 200.0, level="paid"),  # a null key
    ], PLAY_LOG)
    return log, songs


def _ids(rows):
    return sorted((r["item_in_session"], r["song_id"]) for r in rows)


def test_left_fact_keeps_misses_and_fans_out(tiny):
    log, songs = tiny
    rows = music.fact_plays(log, songs).collect()
    assert _ids(rows) == [(0, "SO1"), (0, "SO5"), (1, "SO2"), (1, "SO3"), (2, None), (3, None), (4, None)]
    assert rows[0]["start_time"].microsecond in (0, 400000)


def test_matched_fact_drops_misses(tiny, spark):
    log, songs = tiny
    rows = music.fact_plays_matched(log, songs).collect()
    assert _ids(rows) == [(0, "SO1"), (0, "SO5"), (1, "SO2"), (1, "SO3")]
    assert sorted(r["songplay_id"] for r in rows) == [0, 1, 2, 3]
    assert all(r["start_time"].microsecond == 0 for r in rows)


def test_lookup_fact_one_row_per_play(tiny):
    log, songs = tiny
    rows = music.fact_plays_lookup(log, songs).collect()
    assert _ids(rows) == [(0, "SO1"), (1, "SO2"), (2, None), (3, None), (4, None)]
    assert [r["songplay_id"] for r in sorted(rows, key=lambda r: r["start_time"])] == [1, 2, 3, 4, 5]
    assert sorted(r["start_time"] for r in rows)[0] == 1543104000000


def test_hashed_fact_rounds_durations_and_shares_ids_within_a_second(tiny):
    log, songs = tiny
    rows = music.fact_plays_hashed(log, songs).collect()
    assert (2, "SO4") in _ids(rows)
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item_in_session"], set()).add(r["songplay_id"])
    assert by_item[0] == by_item[1]
    assert by_item[2] != by_item[0]


def test_plays_travel_with_a_short_key_of_their_song(spark):
    """Texts that only read alike when joined, nulls and other lengths don't match."""
    # made-up songs
    songs = [("S1", "ab", "c", 1.0), ("S2", "a", "bc", 1.0), ("S3", "ab", None, 1.0), ("S4", "ab", "c", 1.4), ("S5", "zero", "z", 0.0)]
    catalog = spark.createDataFrame(songs, "song_id string, title string, artist_name string, duration double").withColumn("artist_id", F.lit("A"))
    played = [(1, "ab", "c", 1.0), (2, "a", "bc", 1.0), (3, "ab", None, 1.0), (4, "ab", "c", None), (5, "zero", "z", -0.0), (6, "c", "ab", 1.0)]
    log = spark.createDataFrame(played, "itemInSession int, song string, artist string, length double").selectExpr(
        "*", "7L sessionId", "'NextSong' page", "0L ts")
    found = music.match_log(log.union(log), ["ts"], catalog, "left")
    assert found.columns == ["sessionId", "itemInSession", "ts", "song_id", "artist_id"]
    assert {kind for _, kind in music.plays_by_song(log, ["ts"]).dtypes} == {"bigint", "int"}
    assert sorted((r.itemInSession, r.song_id) for r in found.collect()) == [(1, "S1"), (2, "S2"), (3, None), (4, None), (5, "S5"), (6, None)]
    whole = music.match_log(log, ["ts"], catalog, "inner", whole_seconds=True)
    assert sorted((r.itemInSession, r.song_id) for r in whole.collect()) == [(1, "S1"), (1, "S4"), (2, "S2"), (5, "S5")]
