"""Readers and writers round-trip values and types through fresh folders."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from starloom.schemas import PLAY_LOG, STAGED_LOG, USERS
from starloom.sinks.files import write_csv_quoted, write_parquet_partitioned
from starloom.sinks.tables import (
    append_rows, commit_version, load_dimension, overwrite_partitions, read_table_at, reset_tables,
)
from starloom.sources.files import (
    read_csv_files, read_csv_named, read_csv_with_dictionary, read_json_tree, read_period,
)
from starloom.sources.staging import LOG_STAGING_PATHS, stage_json_by_paths


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_tree_reads_nested_files_with_schema(spark, scratch_dir):
    # Made-up log records for the test; userId is text and one agent has quotes.
    _write(f"{scratch_dir}/log_data/2023/12/2023-12-01-events.json",
           '{"page":"NextSong","ts":1701432123456,"sessionId":7301,"itemInSession":0,"userId":"u51",'
           '"userAgent":"\\"Mozilla/5.0\\""}\n'
           '{"page":"Home","ts":1701432150000,"sessionId":7301,"itemInSession":1,"userId":""}\n')
    _write(f"{scratch_dir}/log_data/2024/01/2024-01-01-events.json",
           '{"page":"NextSong","ts":1704067200000,"sessionId":7,"itemInSession":0,"userId":"9"}\n')
    _write(f"{scratch_dir}/log_data/notes.txt", "not a log\n")
    schema = PLAY_LOG.__class__([f for f in PLAY_LOG.fields if f.name != "source_file"])
    df = read_json_tree(spark, scratch_dir, schema, with_file="source_file")
    rows = sorted(df.collect(), key=lambda r: (r["ts"]))
    assert len(rows) == 3
    assert rows[0]["userAgent"] == '"Mozilla/5.0"' and rows[1]["userId"] == ""
    assert rows[0]["source_file"] == "log_data/2023/12/2023-12-01-events.json"
    assert read_period(df, "2024-01-15").count() == 1


def test_csv_files_keep_quotes_and_empty_fields(spark, scratch_dir):
    # Made-up export lines; a doubled quote inside a quoted field and an empty field.
    _write(f"{scratch_dir}/event_data/2018-11-06-events.csv",
           'artist,song,length,userId\n'
           '"The ""Band""",Song A,1.5,39\n'
           ',,,\n'
           '" Spaced ",B,2,40\n')
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(c, StringType()) for c in ["artist", "song", "length", "userId"]])
    rows = read_csv_files(spark, f"{scratch_dir}/event_data", schema).collect()
    assert rows[0]["artist"] == 'The "Band"'
    assert rows[2]["artist"] == " Spaced "
    assert len(rows) == 3


def test_headerless_csv_by_position_and_dictionary(spark, scratch_dir):
    # Made-up sale lines and a made-up data dictionary.
    _write(f"{scratch_dir}/pp/part.csv", '"{ID-1}","100","1995-01-01 00:00"\n"{ID-2}","200",""\n')
    _write(f"{scratch_dir}/dict.tsv", "Data item \tDescription\nTransaction unique identifier\tid\n"
           "Price\tamount\nDate of Transfer\twhen\n")
    by_name = read_csv_named(spark, f"{scratch_dir}/pp", ["a", "b", "c"]).collect()
    assert by_name[0]["a"] == "{ID-1}"
    named = read_csv_with_dictionary(spark, f"{scratch_dir}/pp", f"{scratch_dir}/dict.tsv")
    assert named.columns == ["transaction_unique_identifier", "price", "date_of_transfer"]


def test_stage_json_by_paths_casts_text_numbers(spark):
    # Made-up JSON lines; userId and sessionId are written as strings.
    lines = spark.createDataFrame([('{"firstName":"Ann","sessionId":"42","itemInSession":3,'
                                    '"userId":"39","ts":1701432123456,"length":"218.5"}',)], "value string")
    row = stage_json_by_paths(lines, LOG_STAGING_PATHS, STAGED_LOG).collect()[0]
    assert row["first_name"] == "Ann" and row["session_id"] == 42 and row["user_id"] == "39"
    assert row["ts"] == 1701432123456 and row["length"] == 218.5 and row["artist"] is None


def test_quoted_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([('He said "hi"', 1), ("", 2)], "t string, n int")
    write_csv_quoted(df, f"{scratch_dir}/q")
    text = "".join(open(os.path.join(f"{scratch_dir}/q", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{scratch_dir}/q")) if f.endswith(".csv"))
    assert '"He said ""hi"""' in text and '"n"' in text
    back = spark.read.option("header", "true").option("escape", '"').csv(f"{scratch_dir}/q")
    assert sorted(r["t"] or "" for r in back.collect()) == ["", 'He said "hi"']


def test_partition_overwrite_replaces_only_its_partition(spark, scratch_dir):
    a = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "period string, v int")
    overwrite_partitions(a, scratch_dir, "t", ["period"])
    b = spark.createDataFrame([("2024-02", 20)], "period string, v int")
    overwrite_partitions(b, scratch_dir, "t", ["period"])
    overwrite_partitions(b, scratch_dir, "t", ["period"])
    got = sorted((r["period"], r["v"]) for r in spark.read.parquet(f"{scratch_dir}/t").collect())
    assert got == [("2024-01", 1), ("2024-02", 20)]


def test_partitioned_write_round_trip(spark, scratch_dir):
    df = spark.range(100).select((F.col("id") % 3).cast("int").alias("year"), F.col("id"))
    write_parquet_partitioned(df, f"{scratch_dir}/p", ["year"], within=["id"])
    back = spark.read.parquet(f"{scratch_dir}/p")
    assert back.count() == 100 and sorted(back.columns) == ["id", "year"]


def test_table_modes(spark, scratch_dir):
    reset_tables(spark, {"users": USERS}, scratch_dir, database="star_test")
    assert read_table_at(spark, scratch_dir, "users").count() == 0
    rows = spark.createDataFrame([("1", "A", "B", "F", "free")], USERS)
    append_rows(rows, scratch_dir, "users", USERS)
    append_rows(rows, scratch_dir, "users", USERS)
    assert read_table_at(spark, scratch_dir, "users").count() == 2
    spark.catalog.refreshTable("star_test.users")
    assert spark.table("star_test.users").count() == 2
    load_dimension(rows, scratch_dir, "users", schema=USERS)
    assert read_table_at(spark, scratch_dir, "users").count() == 1
    p1 = commit_version(rows, scratch_dir, "v", 0)
    p2 = commit_version(rows, scratch_dir, "v", 0)
    assert p1 == p2 and spark.read.parquet(p1).count() == 1


def test_sql_over_views_and_loads_by_name(spark, scratch_dir):
    from starloom.sinks.tables import load_csv_into, load_parquet_into
    from starloom.sources.sql import sql_over_views
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    out = sql_over_views(spark, {"a_view": a}, "SELECT v FROM a_view WHERE id = 2").collect()
    assert [r["v"] for r in out] == ["y"]
    # Columns written in another order load by name, and bad numbers become null.
    spark.createDataFrame([("9", "1"), ("q", "2")], "level string, user_id string") \
        .write.option("header", "true").csv(f"{scratch_dir}/csv")
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    schema = StructType([StructField("user_id", StringType()), StructField("level", IntegerType())])
    loaded = sorted(tuple(r) for r in load_csv_into(spark, f"{scratch_dir}/csv", schema,
                                                    scratch_dir, "t").collect())
    assert loaded == [("1", 9), ("2", None)]
    a.write.parquet(f"{scratch_dir}/pq")
    got = load_parquet_into(spark, {"p": f"{scratch_dir}/pq"},
                            {"p": StructType([StructField("v", StringType()), StructField("id", IntegerType())])},
                            scratch_dir)
    assert sorted(tuple(r) for r in got["p"].collect()) == [("x", 1), ("y", 2)]


def test_command_line_runner(spark, sf0001, scratch_dir):
    from starloom.cli import main, registry
    assert {"fact_plays", "housing_star", "keyed_play_tables", "check_unique_keys"} <= set(registry())
    out = main(["dim_songs", sf0001, f"{scratch_dir}/songs"], spark=spark)
    assert spark.read.parquet(out).count() > 0


def test_partitioned_files_keep_rows_in_key_order(spark, scratch_dir):
    """Rows of one session lie side by side, so that their texts compress."""
    rows = spark.range(4000).selectExpr("id % 2 AS part", "hash(id) AS session")
    write_parquet_partitioned(rows, f"{scratch_dir}/t", ["part"], within=["session"], tasks=3)
    files = spark.read.parquet(f"{scratch_dir}/t").inputFiles()
    assert len(files) >= 3
    for file in files:
        found = [r.session for r in spark.read.parquet(file).coalesce(1).collect()]
        assert found == sorted(found)
