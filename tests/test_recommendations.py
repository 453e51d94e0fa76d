"""Recommendations for made-up listeners with tastes of their own."""

import random
from collections import Counter, defaultdict

from starloom.plans.recommendations import recommend_songs
from starloom.schemas import PLAY_LOG, SONG_RECORDS


def _log(spark, plays):
    rows = [dict.fromkeys(PLAY_LOG.fieldNames()) | {"page": "NextSong", "userId": user, "sessionId": session, "itemInSession": i,
                                                    "song": song, "artist": "a"} for i, (user, session, song) in enumerate(plays)]
    return spark.createDataFrame(rows, PLAY_LOG)


def test_held_out_plays_are_found_more_often_than_by_the_most_played_songs(spark):
    draw, plays, held = random.Random(2), [], defaultdict(set)
    for user in range(60):
        taste = [f"t{user % 3}-{i}" for i in range(40)]
        for session in range(6):
            songs = draw.sample(taste, 7) + [f"hit{draw.randint(0, 9)}"]
            if session == 5:
                held[f"u{user}"] = set(songs)
            else:
                plays += [(f"u{user}", user * 10 + session, song) for song in songs]
    played = defaultdict(set)
    for user, _, song in plays:
        played[user].add(song)
    catalog = spark.createDataFrame([(f"SO{i}", 1, "t0-1", None, "a", None, None, None, 1.0, 0) for i in (2, 1)], SONG_RECORDS)
    found = recommend_songs(_log(spark, plays), catalog, k=10).collect()
    best = defaultdict(list)
    for row in sorted(found, key=lambda r: (r.user_id, r.rank)):
        best[row.user_id].append(row.song)
        assert row.song not in played[row.user_id] and row.song_id == ("SO1" if row.song == "t0-1" else None)
    assert all(len(best[user]) == 10 == len(set(best[user])) for user in played)
    often = [song for song, _ in Counter(song for songs in played.values() for song in songs).most_common()]
    hits = sum(len(held[user] & set(best[user])) for user in played)
    plain = sum(len(held[user] & set([song for song in often if song not in played[user]][:10])) for user in played)
    assert hits > 1.5 * plain


def test_listeners_who_know_every_song_and_empty_logs(spark):
    catalog = spark.createDataFrame([], SONG_RECORDS)
    log = _log(spark, [("u1", 1, "x"), ("u1", 1, "y"), ("u2", 2, "x"), ("", 3, "z"), (None, 3, "z")])
    assert {(r.user_id, r.rank, r.song) for r in recommend_songs(log, catalog).collect()} == {
        ("u1", 1, "z"), ("u2", 1, "y"), ("u2", 2, "z")}
    assert recommend_songs(log.limit(0), catalog).count() == 0


def test_candidates_are_added_up_where_a_listeners_lists_arrive(spark, capsys):
    """They are dozens for every play, so they must not move one by one."""
    found = recommend_songs(_log(spark, [("u1", 1, "x"), ("u1", 1, "y"), ("u2", 2, "x")]), spark.createDataFrame([], SONG_RECORDS))
    capsys.readouterr()
    found.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(user_id#" in line]
    assert any("REPARTITION_BY_COL" in line for line in moved)
    assert not any(", song#" in line for line in moved)
