"""Relational operators, load rules and checks on hand-built rows."""

from pyspark.sql import functions as F

from starloom.operators.joins import lookup_first_match
from starloom.operators.merge import apply_changes, build_keyed_table, insert_if_absent, upsert_columns
from starloom.operators.quality import (
    QualityError, check_not_empty, check_references, check_unique, enforce,
)
from starloom.operators.relational import dedupe_by_key, latest_per_key, sequence_key


def test_dedupe_first_and_last_with_null_order(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", None, "y"), ("a", 1, "z"), ("b", None, "w")],
                               "k string, o int, v string")
    first = {r["k"]: r["v"] for r in dedupe_by_key(df, "k", ["o"], "first").collect()}
    last = {r["k"]: r["v"] for r in dedupe_by_key(df, "k", ["o"], "last").collect()}
    assert first == {"a": "z", "b": "w"}
    assert last == {"a": "x", "b": "w"}


def test_latest_per_key_keeps_ties(spark):
    df = spark.createDataFrame([("u", 5, "free"), ("u", 5, "paid"), ("u", 3, "x"), (None, 9, "n")],
                               "k string, ts int, level string")
    got = sorted(r["level"] for r in latest_per_key(df, "k", "ts").collect())
    assert got == ["free", "paid"]


def test_sequence_key_is_dense_ordered_and_partition_independent(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("o"))
    for parts in (1, 3, 8):
        rows = sequence_key(df.repartition(parts), ["o"], start=1, col_name="sid", partitions=parts).collect()
        pairs = sorted((r["o"], r["sid"]) for r in rows)
        assert [s for _, s in pairs] == list(range(1, 1001))


def test_lookup_first_match_never_fans_out(spark):
    rows = spark.createDataFrame([("s", 1.0), ("t", 2.0), (None, 1.0)], "song string, length double")
    cat = spark.createDataFrame([("s", 1.0, "B"), ("s", 1.0, "A"), ("t", 2.5, "C")],
                                "title string, duration double, song_id string")
    out = lookup_first_match(rows, cat, [("song", "title"), ("length", "duration")],
                             order=["song_id"], take=["song_id"])
    got = sorted((r["song"] or "", r["song_id"] or "") for r in out.collect())
    assert got == [("", ""), ("s", "A"), ("t", "")]


def test_insert_if_absent_first_write_wins(spark):
    target = spark.createDataFrame([("k1", 1, "old")], "k string, o int, v string")
    batch = spark.createDataFrame([("k1", 0, "earlier"), ("k2", 5, "b"), ("k2", 4, "a")],
                                  "k string, o int, v string")
    got = {r["k"]: r["v"] for r in insert_if_absent(target, batch, "k", ["o"]).collect()}
    assert got == {"k1": "earlier", "k2": "a"}


def test_upsert_columns_is_order_independent(spark):
    b1 = spark.createDataFrame([("u", 10, "Ann", "free")], "user_id string, ts int, name string, level string")
    b2 = spark.createDataFrame([("u", 5, "Anne", "paid"), ("u", 20, "Annie", "paid")],
                               "user_id string, ts int, name string, level string")
    a = upsert_columns(upsert_columns(None, b1, "user_id", ["level"], ["ts"]), b2, "user_id", ["level"], ["ts"])
    b = upsert_columns(upsert_columns(None, b2, "user_id", ["level"], ["ts"]), b1, "user_id", ["level"], ["ts"])
    ra, rb = a.collect()[0], b.collect()[0]
    assert (ra["name"], ra["level"]) == ("Anne", "paid") == (rb["name"], rb["level"])
    again = upsert_columns(a, b2, "user_id", ["level"], ["ts"]).collect()[0]
    assert (again["name"], again["level"]) == ("Anne", "paid")


def test_keyed_table_last_line_wins(spark):
    df = spark.createDataFrame([(1, 0, "a", "f1", 1), (1, 0, "b", "f1", 2), (1, 1, "c", "f0", 9)],
                               "s int, i int, song string, file string, line int")
    out = build_keyed_table(df, ["s", "i", "song"], ["s"], ["i"], ["file", "line"]).collect()
    assert sorted((r["s"], r["i"], r["song"]) for r in out) == [(1, 0, "b"), (1, 1, "c")]


def test_apply_changes(spark):
    base = spark.createDataFrame([("1", "100"), ("2", "200"), ("3", "300")], "id string, price string")
    ch = spark.createDataFrame([("2", "250", "C", 1), ("3", "300", "C", 1), ("3", "300", "D", 2),
                                ("4", "400", "A", 3), ("9", "0", "D", 4)],
                               "id string, price string, status string, line int")
    got = sorted(tuple(r) for r in apply_changes(base, ch, "id", "status", ["line"], ["id", "price"]).collect())
    assert got == [("1", "100"), ("2", "250"), ("4", "400")]


def test_checks_find_planted_violations(spark):
    # Made-up rows with a repeated key, an orphan and an empty table.
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 3)], "k string, v int")
    fact = spark.createDataFrame([("a",), ("z",), (None,), ("",)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert check_unique(dim, "dim", ["k"]).collect()[0]["violations"] == 1
    assert check_references(fact, "fact", F.col("k"), dim.select("k"), "k").collect()[0]["violations"] == 1
    report = check_not_empty({"dim": dim, "empty": empty})
    try:
        enforce(report)
        raise AssertionError("expected a failure")
    except QualityError as err:
        assert "empty" in str(err)
