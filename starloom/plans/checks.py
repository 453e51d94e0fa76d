"""Data-quality reports over the raw inputs of both stars.

Each report is one DataFrame of (table_name, check_name, violations,
passed); ``starloom.operators.quality.enforce`` fails a run on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_whole_number, normalise_postcode
from starloom.operators.quality import (
    check_not_empty, check_not_null, check_references, check_types, check_unique,
    union_reports,
)
from starloom.operators.relational import preview, row_counts

# Required (never-null) columns of the raw tables.
REQUIRED = {
    "song_records": ["song_id", "artist_id", "title"],
    "play_log": ["ts", "sessionId", "itemInSession", "page"],
    "price_paid": ["transaction_unique_identifier", "price", "date_of_transfer", "postcode"],
    "postcode_grid": ["postcode"],
}


def not_empty_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table has at least one row."""
    return check_not_empty(tables)


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in the required columns, all rows counted."""
    return union_reports([check_not_null(tables[t], t, cols) for t, cols in REQUIRED.items()])


def unique_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values carried by two or more distinct rows, per table."""
    sales = tables["price_paid"].where(F.col("record_status") == "A")
    return union_reports([
        check_unique(tables["song_records"], "song_records", ["song_id"]),
        check_unique(tables["play_log"], "play_log", ["sessionId", "itemInSession"]),
        check_unique(sales, "price_paid", ["transaction_unique_identifier"]),
        check_unique(tables["postcode_grid"], "postcode_grid",
                     normalise_postcode("postcode"), ["_key"]),
        check_unique(tables["district_codes"], "district_codes", ["district_code"]),
    ])


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """References with no matching row; null and "" references are allowed."""
    grid_codes = tables["postcode_grid"].select(normalise_postcode("postcode"))
    changes = tables["price_changes"].where(F.col("record_status").isin("C", "D"))
    return union_reports([
        check_references(tables["price_paid"], "price_paid", normalise_postcode("postcode"),
                         grid_codes, "postcode"),
        check_references(tables["postcode_grid"], "postcode_grid", F.col("admin_district_code"),
                         tables["district_codes"].select("district_code"), "admin_district_code"),
        check_references(changes, "price_changes", F.col("transaction_unique_identifier"),
                         tables["price_paid"].select("transaction_unique_identifier"),
                         "transaction_unique_identifier"),
    ])


def _present(c: str):
    col = F.col(c)
    return col.isNotNull() & (col != "")


def type_violation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values that do not fit their declared type, length or domain."""
    pp = {
        "price:type": _present("price") & ~is_whole_number("price"),
        "date_of_transfer:type": _present("date_of_transfer")
        & F.try_to_timestamp(F.col("date_of_transfer"), F.lit("yyyy-MM-dd HH:mm")).isNull(),
        "postcode:length": _present("postcode")
        & (F.length(normalise_postcode("postcode")) > 7),
        "property_type:domain": _present("property_type")
        & ~F.col("property_type").isin("D", "S", "T", "F", "O"),
        "duration:domain": _present("duration") & ~F.col("duration").isin("F", "L"),
    }
    grid = {
        "eastings:type": _present("eastings") & ~is_whole_number("eastings"),
        "northings:type": _present("northings") & ~is_whole_number("northings"),
    }
    csv = {"ts:type": _present("ts") & F.btrim("ts").try_cast("double").isNull()}
    return union_reports([
        check_types(tables["price_paid"], "price_paid", pp),
        check_types(tables["postcode_grid"], "postcode_grid", grid),
        check_types(tables["play_csv"], "play_csv", csv),
    ])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of each table, repeats included."""
    return row_counts(tables)


def table_preview(df: DataFrame, n: int = 5, key=("song_id", "title", "artist_id")) -> DataFrame:
    """The first n rows by key (nulls last); remaining columns break ties."""
    return preview(df, n, list(key) + [c for c in df.columns if c not in key])


def music_star_integrity(fact: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame) -> DataFrame:
    """Songplays whose song, artist or user has no row in its dimension table.

    Null keys of unmatched plays are allowed; any other key must exist.
    """
    return union_reports([
        check_references(fact, "songplays", F.col(key), dimension.select(key), key)
        for key, dimension in {"song_id": songs, "artist_id": artists, "user_id": users}.items()
    ])
