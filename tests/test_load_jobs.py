"""Load jobs against their SQL statements, plus rerun and order properties."""

import pytest
from starloom.plans import loads, sql
from starloom.plans.file_loads import FileLoad
from starloom.session import new_run_dir
from starloom.sources.files import read_period, read_table


def test_monthly_load_rerun_and_order(spark, sf0001):
    """Loading months twice, in reverse order, equals loading each once in order."""
    log = read_table(spark, sf0001, "play_log")
    songs = read_table(spark, sf0001, "song_records")
    periods = loads.log_periods(log)
    root = new_run_dir(spark, "monthly-rerun")
    for p in list(reversed(periods)) + list(periods):
        loads.period_music_load(spark, log, songs, root, f"{p}-01")
    again = spark.read.parquet(f"{root}/songplays").drop("period")
    once = loads.backfill_play_months(spark, log, songs, new_run_dir(spark, "monthly-once"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
    users_a = spark.read.parquet(f"{root}/users").collect()
    assert len(users_a) > 0


def test_rowwise_load_does_not_depend_on_file_order_or_reruns(spark, sf0001):
    """Loading the newest month first, then everything, then everything again gives the same songplays."""
    log = read_table(spark, sf0001, "play_log")
    songs = read_table(spark, sf0001, "song_records")
    once = sorted(map(repr, loads.rowwise_music_load(spark, log, songs, new_run_dir(spark, "rw-once")).collect()))
    root = new_run_dir(spark, "rw-parts")
    for part in (read_period(log, f"{loads.log_periods(log)[-1]}-01"), log, log):
        found = loads.rowwise_music_load(spark, part, songs, root)
    assert sorted(map(repr, found.collect())) == once


def _tables(load):
    return [sorted(map(repr, table.collect())) for table in (load.ledger(), load.songplays(), load.users(), load.time())]


def test_file_load_goes_on_at_the_first_file_without_a_commit(spark, odd, monkeypatch):
    """Stopped after every file in turn, by a limit and by failures before, between and after commits."""
    log = read_table(spark, odd, "play_log")
    files = sorted(r.source_file for r in log.select("source_file").distinct().collect())[:6]
    log, songs = log.where(log.source_file.isin(files)), read_table(spark, odd, "song_records")
    whole = FileLoad(spark, new_run_dir(spark, "files-whole"))
    whole.load(log, songs)
    expected = _tables(whole)
    assert len(expected[0]) == 6

    single = FileLoad(spark, new_run_dir(spark, "files-single"))
    for count in range(1, 7):
        assert [r.source_file for r in single.load(log, songs, most=1).orderBy("file_no").collect()] == files[:count]
        assert single.songplays().count() == single.ledger().agg({"songplays_total": "max"}).first()[0]
        assert single.users().count() == single.ledger().agg({"users_total": "max"}).first()[0]
    assert _tables(single) == expected

    commit, stopped = FileLoad._commit, FileLoad(spark, new_run_dir(spark, "files-stopped"))
    for allowed in (0, 1, 2):
        left = iter(range(allowed))

        def fail_later(load, row):
            if next(left, None) is None:
                raise InterruptedError
            commit(load, row)

        monkeypatch.setattr(FileLoad, "_commit", fail_later)
        with pytest.raises(InterruptedError):
            stopped.load(log, songs)
    monkeypatch.setattr(FileLoad, "_commit", commit)
    assert stopped.ledger().count() == 3
    stopped.load(log, songs)
    assert _tables(stopped) == expected
    stopped.load(log, songs)
    assert _tables(stopped) == expected


def test_lake_load_rerun_replaces_output(spark, sf0001):
    log = read_table(spark, sf0001, "play_log")
    songs = read_table(spark, sf0001, "song_records")
    root = new_run_dir(spark, "lake-rerun")
    first = sorted(map(repr, loads.lake_music_star(spark, log, songs, root).collect()))
    second = sorted(map(repr, loads.lake_music_star(spark, log, songs, root).collect()))
    assert first == second and len(first) > 0
    assert spark.read.parquet(f"{root}/songs").count() == spark.read.parquet(f"{root}/songs").distinct().count()


def test_lake_load_from_json_files(spark, scratch_dir):
    """Catalog and log read from JSON file trees with declared schemas, then loaded."""
    import json
    import os

    from starloom.schemas import PLAY_LOG, SONG_RECORDS
    from starloom.sources.files import read_json_tree

    def put(path, rows):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(json.dumps(r) + "\n" for r in rows))

    # Made-up song files and a made-up day of activity for the test.
    put(f"{scratch_dir}/song_data/A/B/TR1.json", [{"song_id": "SO1", "num_songs": 1, "title": "Hit",
        "artist_id": "AR1", "artist_name": "Band", "artist_location": "", "artist_latitude": None,
        "artist_longitude": None, "duration": 200.5, "year": 0}])
    put(f"{scratch_dir}/song_data/A/C/TR2.json", [{"song_id": "SO2", "num_songs": 1, "title": "Other",
        "artist_id": "AR1", "artist_name": "Band", "artist_location": "X", "artist_latitude": 1.0,
        "artist_longitude": 2.0, "duration": 100.0, "year": 1999}])
    put(f"{scratch_dir}/log_data/2023/12/2023-12-01-events.json", [
        {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
         "lastName": "Lee", "length": 200.5, "level": "free", "location": "T", "method": "PUT",
         "page": "NextSong", "registration": 1.0, "sessionId": 9, "song": "Hit", "status": 200,
         "ts": 1701432123456, "userAgent": "\"agent\"", "userId": "u51"},
        {"artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 1,
         "lastName": "Lee", "length": None, "level": "free", "location": "T", "method": "GET",
         "page": "Home", "registration": 1.0, "sessionId": 9, "song": None, "status": 200,
         "ts": 1701432190000, "userAgent": "\"agent\"", "userId": "u51"}])
    log_schema = PLAY_LOG.__class__([f for f in PLAY_LOG.fields if f.name != "source_file"])
    log = read_json_tree(spark, scratch_dir, log_schema, with_file="source_file")
    log = log.where(log["source_file"].startswith("log_data/"))
    songs = read_json_tree(spark, f"{scratch_dir}/song_data", SONG_RECORDS)
    out = loads.lake_music_star(spark, log, songs, f"{scratch_dir}/lake").collect()
    assert [(r["song_id"], r["artist_id"], r["year"], r["month"]) for r in out] == [("SO1", "AR1", 2023, 12)]
    assert spark.read.parquet(f"{scratch_dir}/lake/songs").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/lake/users").collect()[0]["first_name"] == "Ann"


def test_build_music_star_dispatches_variants(spark, sf0001):
    log = read_table(spark, sf0001, "play_log")
    songs = read_table(spark, sf0001, "song_records")
    staged = loads.build_music_star(spark, log, songs, new_run_dir(spark, "x-staged"), "staged")
    assert staged.count() == loads.staged_music_star(
        spark, log, songs, new_run_dir(spark, "y-staged")).count()
    with pytest.raises(ValueError):
        loads.build_music_star(spark, log, songs, new_run_dir(spark, "x-bad"), "nightly")
    with pytest.raises(ValueError):
        loads.build_music_star(spark, log, songs, new_run_dir(spark, "x-month"), "monthly")


def test_loads_on_an_empty_log(spark, sf0001):
    log = read_table(spark, sf0001, "play_log").limit(0)
    songs = read_table(spark, sf0001, "song_records")
    empty_rowwise = loads.rowwise_music_load(spark, log, songs, new_run_dir(spark, "empty-rw"))
    empty_backfill = loads.backfill_play_months(spark, log, songs, new_run_dir(spark, "empty-bf"))
    assert empty_rowwise.count() == 0 and empty_backfill.count() == 0
    assert empty_rowwise.columns == ["songplay_id", "start_time", "user_id", "level", "song_id",
                                     "artist_id", "session_id", "item_in_session", "location",
                                     "user_agent"]
    assert dict(empty_rowwise.dtypes)["start_time"] == "bigint"
