"""Reruns replace what they should, and the tables a load writes match the raw rows."""

import pytest
from pyspark.sql import functions as F

from starloom.functions.text import whole_number
from starloom.operators.relational import conform
from starloom.plans import housing, loads, sql
from starloom.schemas import PRICE_PAID_FIELDS
from starloom.sinks.tables import commit_version, current_table, switch_table
from starloom.sources.files import read_table


def test_lake_rerun_with_less_input_leaves_only_its_rows(spark, sf0001, scratch_dir):
    log, songs = read_table(spark, sf0001, "play_log"), read_table(spark, sf0001, "song_records")
    loads.lake_music_star(spark, log, songs, scratch_dir)
    month = log.where(F.col("source_file").startswith(f"log_data/{loads.log_periods(log)[0].replace('-', '/')}/"))
    few = songs.where("song_id < 'SOM'")
    again = loads.lake_music_star(spark, month, few, scratch_dir)
    fresh = loads.lake_music_star(spark, month, few, f"{scratch_dir}/fresh")
    assert again.count() == fresh.count()
    counts = [[tuple(r) for r in loads.written_keys(spark, root).collect()] for root in (scratch_dir, f"{scratch_dir}/fresh")]
    assert counts[0] == counts[1]


def test_month_without_files_ends_empty(spark, sf0001, scratch_dir):
    log, songs = read_table(spark, sf0001, "play_log"), read_table(spark, sf0001, "song_records")
    first = loads.log_periods(log)[0]
    assert loads.period_music_load(spark, log, songs, scratch_dir, f"{first}-01").count() > 0
    gone = log.where(~F.col("source_file").startswith(f"log_data/{first.replace('-', '/')}/"))
    assert loads.period_music_load(spark, gone, songs, scratch_dir, f"{first}-01", gate=False).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/songplays").count() == 0


def test_log_rows_outside_month_folders_raise(spark):
    log = spark.createDataFrame([("log_data/2024/01/a.json",), ("elsewhere/a.json",)], "source_file string")
    with pytest.raises(ValueError, match="1 log rows"):
        loads.log_periods(log)


def test_missing_dimension_rows_are_reported(spark, sf0001, scratch_dir):
    log, songs = read_table(spark, sf0001, "play_log"), read_table(spark, sf0001, "song_records")
    plays = loads.lake_music_star(spark, log, songs, scratch_dir, song_partitions=("year",))
    lost = plays.where("user_id != ''").first().user_id
    users = spark.read.parquet(f"{scratch_dir}/users").where(F.col("user_id") != lost).toPandas()
    spark.createDataFrame(users, spark.read.parquet(f"{scratch_dir}/users").schema).write.mode("overwrite").parquet(
        f"{scratch_dir}/users"
    )
    found = {r.check_name: r.violations for r in loads.written_integrity(spark, scratch_dir).collect()}
    assert found == {"refs:song_id": 0, "refs:artist_id": 0, "refs:user_id": plays.where(F.col("user_id") == lost).count()}


def test_readers_follow_the_last_switch(spark, scratch_dir):
    first = switch_table(spark.range(3), scratch_dir, "sales", 1)
    # the new version is derived from the current one
    second = switch_table(first.where("id > 0"), scratch_dir, "sales", 2)
    commit_version(spark.range(9), scratch_dir, "sales", "unfinished")
    assert first.count() == 3
    assert second.count() == current_table(spark, scratch_dir, "sales").count() == 2


def test_housing_star_keeps_line_breaks(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "price_paid")
    # made-up streets with signs that text formats treat specially
    odd = raw.where("record_status = 'A' and transaction_unique_identifier is not null").limit(40)
    odd = spark.createDataFrame(odd.collect(), odd.schema).withColumn("street", F.lit('HIGH\nST "A", \\N'))
    grid, districts = read_table(spark, sf0001, "postcode_grid"), read_table(spark, sf0001, "district_codes")
    sales = housing.housing_star(spark, odd.select(*PRICE_PAID_FIELDS), grid, districts, scratch_dir)
    assert sales.count() == odd.select("transaction_unique_identifier").distinct().count()
    assert sales.where("id is null or date is null").count() == 0


def test_numbers_written_as_text(spark):
    df = spark.createDataFrame([(t,) for t in ("9007199254740993", "1.5E+3", "NaN", "1d", "12.7", " 8 ", None)], "x string")
    schema = spark.createDataFrame([], "x bigint").schema
    assert [r[0] for r in conform(df, schema).collect()][:3] == [9007199254740993, 1500, None]
    assert [r[0] for r in df.select(whole_number("x")).collect()][1:] == [1500, None, None, 12, 8, None]
