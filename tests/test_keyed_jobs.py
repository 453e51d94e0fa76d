"""Keyed-table jobs against their SQL statements on the generated tables."""

import pytest

from starloom.jobs import keyed as jobs
from starloom.plans import keyed, sql

KEYED_JOBS = [
    "play_extract", "plays_by_session_item", "plays_by_user_session", "users_by_song",
    "song_at_session_item", "session_playlist", "listeners_of_song", "keyed_play_tables",
]


def test_written_tables_answer_the_lookups(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/tables"
    jobs.keyed_play_tables(spark, sf0001, root)
    by_item, by_user, by_song = (
        spark.read.parquet(f"{root}/{t}") for t in ("plays_by_session_item", "plays_by_user_session", "users_by_song")
    )
    play = by_user.where("user_id is not null and song is not null").orderBy("user_id", "session_id").first()
    found = {
        "song": (keyed.song_at_session_item(by_item, play.session_id, play.item_in_session),
                 jobs.song_at_session_item(spark, sf0001, play.session_id, play.item_in_session)),
        "playlist": (keyed.session_playlist(by_user, play.user_id, play.session_id),
                     jobs.session_playlist(spark, sf0001, play.user_id, play.session_id)),
        "listeners": (keyed.listeners_of_song(by_song, play.song), jobs.listeners_of_song(spark, sf0001, play.song)),
    }
    for name, (written, direct) in found.items():
        rows = sorted(map(str, written.collect()))
        assert rows and rows == sorted(map(str, direct.collect())), name


def test_playlist_is_in_item_order(spark, sf001):
    rows = jobs.session_playlist(spark, sf001).collect()
    items = [r["item_in_session"] for r in rows]
    assert items == sorted(items) and len(items) > 0
