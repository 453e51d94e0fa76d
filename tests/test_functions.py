"""Column expressions on hand-built rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.text import (
    compose_address, decode_country, decode_new_build, decode_property_type, decode_tenure,
    hash_key, normalise_postcode, strip_braces, whole_number,
)
from starloom.functions.time import (
    calendar_parts, epoch_ms_to_second, epoch_ms_to_ts, parse_date, weekday_number,
)


def one(spark, expr, data, schema):
    return spark.createDataFrame(data, schema).select(expr.alias("v")).collect()


def test_epoch_conversions(spark):
    rows = spark.createDataFrame([(1701432123456,)], "ts bigint").select(
        epoch_ms_to_ts("ts").alias("ms"), epoch_ms_to_second("ts").alias("s")).collect()
    assert rows[0]["ms"] == dt.datetime(2023, 12, 1, 12, 2, 3, 456000)
    assert rows[0]["s"] == dt.datetime(2023, 12, 1, 12, 2, 3)


def test_calendar_parts_iso_week_and_weekdays(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5, 0),), (dt.datetime(2018, 11, 25, 23, 0),)],
                               "t timestamp")
    rows = df.select(*calendar_parts("t")).collect()
    assert (rows[0]["week"], rows[0]["year"], rows[0]["weekday"]) == (1, 2018, 2)
    sunday = df.where(F.dayofmonth("t") == 25).select(
        weekday_number("t", "mon0").alias("a"), weekday_number("t", "sun0").alias("b"),
        weekday_number("t", "sun1").alias("c")).collect()[0]
    assert (sunday["a"], sunday["b"], sunday["c"]) == (6, 0, 1)


def test_hash_key_known_value_and_collision(spark):
    df = spark.createDataFrame([(7301, dt.datetime(2023, 12, 1, 12, 2, 3)),
                                (7301, dt.datetime(2023, 12, 1, 12, 2, 3, 500000)),
                                (None, dt.datetime(2023, 12, 1, 12, 2, 3))],
                               "s bigint, t timestamp")
    keys = [r["k"] for r in df.select(hash_key("s", F.date_trunc("second", "t")).alias("k")).collect()]
    assert keys[0] == "3b0080a1654c30deb403da6568696777"
    assert keys[1] == keys[0]
    assert keys[2] is None


def test_parse_date_and_whole_number(spark):
    df = spark.createDataFrame([("1995-03-24 00:00", "12.7"), ("junk", "1.5E+3"), (None, "x")],
                               "d string, p string")
    rows = df.select(parse_date("d").alias("d"), whole_number("p").alias("p")).collect()
    assert rows[0]["d"] == dt.date(1995, 3, 24) and rows[0]["p"] == 12
    assert rows[1]["d"] is None and rows[1]["p"] == 1500
    assert rows[2]["p"] is None


def test_text_cleanup(spark):
    # Made-up postcodes and ids for the test.
    df = spark.createDataFrame([("{{ABC}}", " \tab1  2cd\n"), ("X", None)], "i string, p string")
    rows = df.select(strip_braces("i").alias("i"), normalise_postcode("p").alias("p")).collect()
    assert rows[0]["i"] == "ABC" and rows[0]["p"] == "AB12CD"
    assert rows[1]["p"] is None


def test_compose_address_skips_nulls_and_empty_flat(spark):
    df = spark.createDataFrame([("HIGH ST", "12", ""), ("HIGH ST", "12", "FLAT 3"),
                                (None, "12", None), (None, None, None)],
                               "street string, paon string, saon string")
    got = [r["v"] for r in df.select(compose_address().alias("v")).collect()]
    assert got == ["HIGH ST; 12", "HIGH ST; 12; FLAT 3", "12", ""]
    shown = [r["v"] for r in df.select(compose_address(null_text="None").alias("v")).collect()]
    assert shown[2] == "None; 12"


def test_decoders(spark):
    df = spark.createDataFrame([("D", "Y", "F", "E123"), ("X", None, None, "N9"),
                                (None, "N", "U", None)],
                               "t string, n string, d string, c string")
    rows = df.select(decode_property_type("t").alias("t"), decode_new_build("n").alias("n"),
                     decode_tenure("d").alias("d"), decode_country("c").alias("c")).collect()
    assert tuple(rows[0]) == ("detached", True, "freehold", "England")
    assert tuple(rows[1]) == (None, False, "leasehold", "Northern Ireland")
    assert tuple(rows[2]) == (None, False, "leasehold", None)
