"""Tables that change by key rewrite only what a commit touches."""

from starloom.operators.merge import insert_if_absent, upsert_columns
from starloom.session import new_run_dir
from starloom.sinks.state import StateTable


def _upsert(held, rows):
    return upsert_columns(held, rows, "k", ["level"], ["ts"])


def test_a_small_batch_leaves_other_buckets_alone(spark):
    first = spark.createDataFrame([(f"u{i}", i, "n", "free") for i in range(100)], "k string, ts int, name string, level string")
    late = spark.createDataFrame([("u7", 900, "other", "paid"), ("new", 1, "n", "paid")], first.schema)
    table = StateTable(spark, new_run_dir(spark, "state"), "users", "k", buckets=16)
    assert table.read() is None
    table.merge(first, _upsert)
    before = table.current_buckets()
    assert len(before) == 16
    table.merge(late, _upsert)
    after = table.current_buckets()
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    expected = sorted(map(repr, _upsert(None, first.unionByName(late)).collect()))
    for repeat in (late, first, late.limit(0)):
        assert sorted(map(repr, table.read().select(*_upsert(None, late).columns).collect())) == expected
        table.merge(repeat, _upsert)
    assert table.read().where("k = 'u7'").first().asDict() | {"bucket": 0} == {
        "k": "u7", "name": "n", "level": "paid", "first_ts": 7, "last_ts": 900, "bucket": 0}


def test_rows_are_inserted_only_where_the_key_is_absent(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "c")], "k int, no int, v string")
    table = StateTable(spark, new_run_dir(spark, "state"), "songs", "k", buckets=4)
    for batch in (rows, rows.withColumn("no", rows.no + 10).withColumn("v", rows.k.cast("string"))):
        table.merge(batch, lambda held, new: insert_if_absent(held, new, "k", ["no"]))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, "a"), (2, "c")]
