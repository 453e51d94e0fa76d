"""Plans that must hold on large tables: what grows with the input is never copied to every task."""

import pytest

from starloom.operators.quality import check_unique
from starloom.plans import price_models, song_links
from starloom.schemas import PLAY_LOG, POSTCODE_GRID, PRICE_PAID, SONG_RECORDS
from starloom.sinks.tables import overwrite_partitions
from tests.test_price_models import sale
from tests.test_valuation import place


@pytest.fixture()
def plan(capsys):
    def read(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return read


def test_local_prices_copy_no_table(spark, plan, scratch_dir):
    spark.createDataFrame([sale(1, 5, "2020-01-01", "P")], PRICE_PAID).write.parquet(f"{scratch_dir}/sales")
    spark.createDataFrame([place("P", 1, 1)], POSTCODE_GRID).write.parquet(f"{scratch_dir}/grid")
    found = price_models.local_price_level(spark.read.parquet(f"{scratch_dir}/sales"), spark.read.parquet(f"{scratch_dir}/grid"))
    assert "Broadcast" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("P", 2020, 1, 1, 1, 5.0)]


def test_repeated_keys_are_found_without_moving_whole_rows(spark, plan):
    rows = [(1, None, "a", 0.0), (1, "a", None, 0.0), (2, "x", "y", 0.0), (2, "x", "y", -0.0), (3, "x", "y", 1.0), (3, "x", "y", None),
            (None, "p", "q", 1.0), (None, "q", "p", 1.0), (4, "x", "y", float("nan")), (4, "x", "y", float("nan"))]
    found = check_unique(spark.createDataFrame(rows, "k int, wide string, other string, n double"), "t", ["k"])
    assert [r.violations for r in found.collect()] == [2]
    moved = [line for line in plan(found).splitlines() if "HashAggregate(keys=[k" in line]
    assert moved and not any("wide" in line for line in moved)


def test_misspelt_songs_meet_by_short_keys(spark, capsys):
    """Each song has dozens of keys, so its texts must not move with every one."""
    log = spark.createDataFrame([dict.fromkeys(PLAY_LOG.fieldNames()) | {"page": "NextSong", "song": "abc", "artist": "b", "length": 9.0}], PLAY_LOG)
    catalog = spark.createDataFrame(
        [dict.fromkeys(SONG_RECORDS.fieldNames()) | {"song_id": "S", "title": "abd", "artist_name": "b", "duration": 9.0}], SONG_RECORDS)
    found = song_links.link_plays_to_catalog(log, catalog)
    capsys.readouterr()
    found.explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    moved = [before for before, line in zip(lines, lines[1:]) if line.startswith("Arguments: hashpartitioning(key#")]
    assert len(moved) == 2 and all(line.startswith("Input [2]") and "_id#" in line for line in moved)
    assert [(r.song_id, r.edits) for r in found.collect()] == [("S", 1)]


def test_a_large_partition_is_written_by_as_many_tasks_as_its_size_asks_for(spark, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        rows = spark.range(0, 64_000, numPartitions=32).selectExpr("'2024-01' AS period", "sha2(string(id), 256) AS text")
        overwrite_partitions(rows, scratch_dir, "t", ["period"])
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(f"{scratch_dir}/t")
    assert written.count() == 64_000
    assert len(written.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
