"""Housing star: cleaning of price-paid sales, the sale fact, property,
date and postcode dimensions, property-type numbering and change files.

Inputs are the headerless price-paid file (``price_paid`` schema), the
monthly change files (``price_changes``), the postcode directory
(``postcode_grid``) and district names (``district_codes``).  Current sales
are rows with record status 'A'; exact repeated rows count once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.functions.geo import national_grid_to_latlon, utm_to_latlon
from starloom.functions.text import (
    compose_address, decode_country, decode_new_build, decode_property_type, decode_tenure,
    is_whole_number, normalise_postcode, strip_braces, whole_number,
)
from starloom.functions.time import parse_date
from starloom.operators.joins import enrich_from_lookup
from starloom.operators.merge import apply_changes
from starloom.operators.quality import check_not_empty, enforce
from starloom.operators.relational import conform, dedupe_by_key
from starloom.schemas import DATE_DIM, POSTCODE, PRICE_PAID_FIELDS, PROPERTY, PROPERTY_TYPES, SALE
from starloom.sinks.files import write_parquet, write_parquet_partitioned
from starloom.sinks.tables import load_dimension, table_path

SALE_FIELDS = [f for f in PRICE_PAID_FIELDS if f != "record_status"]


def current_sales(raw: DataFrame) -> DataFrame:
    """Rows with record status 'A' (additions), exact repeats once."""
    return raw.where(F.col("record_status") == "A").select(*PRICE_PAID_FIELDS).distinct()


def one_per_id(sales: DataFrame, id_col: str = "transaction_unique_identifier") -> DataFrame:
    """One row per non-null transaction id.

    Should two different rows carry one id, the later transfer wins, ties
    going to the greatest row, so the choice is deterministic.  Exact
    copies collapse in the same aggregate, so callers need no DISTINCT
    first.
    """
    rows = sales.where(F.col(id_col).isNotNull())
    others = [c for c in rows.columns if c not in (id_col, "date_of_transfer")]
    return dedupe_by_key(rows, id_col, [parse_date("date_of_transfer"), "date_of_transfer", *others],
                         keep="last")


def sale_per_stripped_id(raw: DataFrame) -> DataFrame:
    """One current sale per id, written with or without braces."""
    return one_per_id(current_sale_rows(raw).withColumn(
        "transaction_unique_identifier", strip_braces("transaction_unique_identifier")))


def current_sale_rows(raw: DataFrame) -> DataFrame:
    """Rows with record status 'A', copies not yet removed (for per-key builders)."""
    return raw.where(F.col("record_status") == "A").select(*PRICE_PAID_FIELDS)


def standard_sales_only(raw: DataFrame) -> DataFrame:
    """Current sales at standard price (category A), all sixteen fields."""
    return current_sales(raw).where(F.col("ppd_category_type") == "A")


def _decoded() -> list[Column]:
    return [decode_property_type("property_type").alias("property_type"),
            decode_new_build("old_new").alias("is_new"),
            decode_tenure("duration").alias("duration")]


def clean_sales(raw: DataFrame) -> DataFrame:
    """Current sales with decoded type, new-build flag and tenure, a parsed date and an address."""
    s = current_sales(raw)
    return s.select(
        "transaction_unique_identifier", "price",
        parse_date("date_of_transfer").alias("date"), "postcode", *_decoded(),
        compose_address().alias("address"), "town_city", "district", "county",
        "ppd_category_type")


def dim_property(raw: DataFrame) -> DataFrame:
    """One row per address: type, new-build flag and tenure of its latest sale.

    The latest sale is the greatest (date, stripped id); the per-address
    maximum is a partial aggregate, so a much-sold address stays cheap.
    """
    s = current_sale_rows(raw).select(
        compose_address().alias("address"), parse_date("date_of_transfer").alias("date"),
        strip_braces("transaction_unique_identifier").alias("id"), *_decoded())
    s = s.where(F.col("address") != "")
    latest = s.groupBy("address").agg(
        F.max(F.struct("date", "id", "property_type", "is_new", "duration")).alias("_l"))
    return latest.select("address", F.col("_l.property_type").alias("property_type"),
                         F.col("_l.is_new").alias("is_new"), F.col("_l.duration").alias("duration"))


def dim_date(raw: DataFrame) -> DataFrame:
    """One row per distinct sale date with year, month, day, ISO week and weekday (1 = Sunday)."""
    dates = (raw.where(F.col("record_status") == "A")
             .select(parse_date("date_of_transfer").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    return dates.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("day"), F.weekofyear("date").alias("week"),
                        F.dayofweek("date").alias("weekday"))


def _sale_columns() -> list[Column]:
    return [strip_braces("transaction_unique_identifier").alias("id"),
            whole_number("price").alias("price"),
            parse_date("date_of_transfer").alias("date"),
            normalise_postcode("postcode").alias("postcode"),
            compose_address().alias("address")]


def fact_sales(raw: DataFrame) -> DataFrame:
    """Sale fact: one row per id with integer price, date, postcode, address, year, month."""
    s = sale_per_stripped_id(raw).select(*_sale_columns())
    s = s.where(F.col("id").isNotNull() & F.col("postcode").isNotNull())
    return s.select("id", "price", "date", "postcode", "address",
                    F.year("date").alias("year"), F.month("date").alias("month"))


def property_types(decoded: DataFrame) -> DataFrame:
    """Number each distinct (property_type, is_new, duration), ascending with nulls first.

    The decoded values come from fixed code lists (six types with null,
    two flags, two tenures), so this table has at most 24 rows and is
    numbered in one small partition.
    """
    combos = decoded.select("property_type", "is_new", "duration").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("property_type", "is_new", "duration")]
    return combos.select(F.row_number().over(Window.orderBy(*order)).cast("bigint")
                         .alias("property_id"), "property_type", "is_new", "duration")


def _with_property_id(df: DataFrame) -> DataFrame:
    types = property_types(df)
    # At most 24 rows (see property_types), so the broadcast is bounded.
    types = types.select("property_id", *[F.col(c).alias(f"_pt_{c}") for c in
                                          ("property_type", "is_new", "duration")])
    on = (F.col("property_type").eqNullSafe(F.col("_pt_property_type"))
          & F.col("is_new").eqNullSafe(F.col("_pt_is_new"))
          & F.col("duration").eqNullSafe(F.col("_pt_duration")))
    return (df.join(F.broadcast(types), on=on, how="inner")
            .drop("_pt_property_type", "_pt_is_new", "_pt_duration"))


def assign_property_ids(raw: DataFrame) -> DataFrame:
    """Every sale with its decoded type, flag and tenure and the number of that combination."""
    s = sale_per_stripped_id(raw).select(
        strip_braces("transaction_unique_identifier").alias("id"), *_decoded())
    return _with_property_id(s).select("id", "property_type", "is_new", "duration", "property_id")


def decoded_sales(raw: DataFrame) -> DataFrame:
    """One row per sale id with fact columns and decoded type, flag and tenure."""
    return sale_per_stripped_id(raw).select(*_sale_columns(), *_decoded())


def star_sales(raw: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """The sale fact of the housing star: fact columns plus property_id.

    Combinations are numbered over every sale with an id (as in
    ``assign_property_ids``); sales without a postcode are then dropped.
    """
    s = decoded if decoded is not None else decoded_sales(raw)
    return (_with_property_id(s).where(F.col("id").isNotNull() & F.col("postcode").isNotNull())
            .select("id", "price", "date", "property_id", "postcode", "address",
                    F.year("date").alias("year"), F.month("date").alias("month")))


# ---------------------------------------------------------------- postcodes
def district_names(districts: DataFrame) -> DataFrame:
    """District code to name; a repeated code keeps its later row (the newer name).

    File order comes from the Parquet row index of each row, qualified by
    the file name, so several files keep their own order.  A lookup that
    was not read from files keeps the order its rows come in.
    """
    try:
        return districts.select(
            "district_code", "district_name",
            F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return districts.select("district_code", "district_name", F.lit("").alias("_file"),
                                F.monotonically_increasing_id().alias("_row"))


def with_district(df: DataFrame, districts: DataFrame, code_col: str,
                  out_col: str = "district") -> DataFrame:
    """Add the district name for a code column; null when the code is unknown."""
    names = district_names(districts)
    return enrich_from_lookup(df, names, code_col, "district_code", "district_name", out_col,
                              order=["_file", "_row"])


def grid_rows(grid: DataFrame) -> DataFrame:
    """Postcode directory rows with the normalised code alongside."""
    return grid.withColumn("code", normalise_postcode("postcode"))


def dim_postcode(grid: DataFrame, districts: DataFrame) -> DataFrame:
    """Postcode dimension: code, district name, country, WGS84 latitude and longitude.

    Rows whose coordinates are blank, district unknown or country unknown
    are dropped; there is no deduplication.
    """
    g = grid_rows(grid).select("code", "eastings", "northings", "admin_district_code",
                               decode_country("country_code").alias("country"))
    g = with_district(g, districts, "admin_district_code")
    # Rows are dropped on the inputs; the conversion keeps only whole-number
    # coordinates, so its outputs are never null.
    g = g.where(F.col("code").isNotNull() & F.col("district").isNotNull()
                & F.col("country").isNotNull())
    g = national_grid_to_latlon(g, "eastings", "northings", max_east=None, max_north=None)
    return g.select("code", "district", "country", "latitude", "longitude")


def postcode_latlon_grid(grid: DataFrame) -> DataFrame:
    """WGS84 latitude and longitude of every postcode with in-grid whole-number coordinates."""
    g = national_grid_to_latlon(grid.select("postcode", "eastings", "northings"))
    return g.select("postcode", "latitude", "longitude")


def postcode_latlon_utm(grid: DataFrame) -> DataFrame:
    """Latitude and longitude with eastings and northings read as UTM zone 30 north."""
    g = utm_to_latlon(grid.select("postcode", "eastings", "northings"))
    return g.select("postcode", "latitude", "longitude")


# ---------------------------------------------------------------- located sales
def located_sales(raw: DataFrame, grid: DataFrame, districts: DataFrame,
                  per_id: bool = False) -> DataFrame:
    """Current sales joined to their postcode's grid row, with district and country.

    Sales without a postcode match are dropped.  Columns: id, price, date,
    postcode, district, country, eastings, northings (integers, null when
    blank).  ``per_id`` keeps one row per sale id.
    """
    s = sale_per_stripped_id(raw) if per_id else current_sales(raw)
    s = s.where(F.col("transaction_unique_identifier").isNotNull()).select(
        strip_braces("transaction_unique_identifier").alias("id"),
        whole_number("price").alias("price"), parse_date("date_of_transfer").alias("date"),
        normalise_postcode("postcode").alias("postcode"))
    g = grid_rows(grid).select(
        F.col("code").alias("postcode"), "admin_district_code",
        decode_country("country_code").alias("country"),
        F.when(is_whole_number("eastings"), F.col("eastings").cast("int")).alias("eastings"),
        F.when(is_whole_number("northings"), F.col("northings").cast("int")).alias("northings"))
    g = with_district(g, districts, "admin_district_code").drop("admin_district_code")
    return s.join(g, on="postcode", how="inner")


def located_sales_by_year(raw: DataFrame, grid: DataFrame, districts: DataFrame) -> DataFrame:
    """Current sales counted per (postcode, year) and joined to the grid.

    The sales are reduced to one row per postcode and year before the
    join, so the join and every later area aggregate see a table bounded
    by postcodes times years, whatever the number of sales or the skew of
    any postcode.  Columns: postcode, year, sales, price_sum, priced,
    district, country, eastings, northings.
    """
    s = current_sales(raw).where(F.col("transaction_unique_identifier").isNotNull()).select(
        normalise_postcode("postcode").alias("postcode"),
        F.year(parse_date("date_of_transfer")).alias("year"),
        whole_number("price").alias("price"))
    counted = s.groupBy("postcode", "year").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("price").cast("bigint")).alias("price_sum"),
        F.count("price").alias("priced"))
    g = grid_rows(grid).select(
        F.col("code").alias("postcode"), "admin_district_code",
        decode_country("country_code").alias("country"),
        F.when(is_whole_number("eastings"), F.col("eastings").cast("int")).alias("eastings"),
        F.when(is_whole_number("northings"), F.col("northings").cast("int")).alias("northings"))
    g = with_district(g, districts, "admin_district_code").drop("admin_district_code")
    return counted.join(g, on="postcode", how="inner")


def sales_star_view(raw: DataFrame, grid: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per sale id with price, date, postcode, district, country and grid coordinates."""
    return located_sales(raw, grid, districts, per_id=True).select(
        "id", "price", "date", "postcode", "district", "country", "eastings", "northings")


# ---------------------------------------------------------------- change files
def base_sales(raw: DataFrame) -> DataFrame:
    """The sales table the change files apply to: one row per id, fifteen raw fields."""
    return one_per_id(current_sale_rows(raw)).select(*SALE_FIELDS)


def apply_month(sales: DataFrame, changes: DataFrame, file_month: str) -> DataFrame:
    """Apply one month's change lines: A and C set the id's row, D removes it."""
    month = changes.where((F.col("file_month") == file_month)
                          & F.col("transaction_unique_identifier").isNotNull())
    return apply_changes(sales, month, "transaction_unique_identifier", "record_status",
                         ["line_no"], SALE_FIELDS)


def change_months(changes: DataFrame) -> list[str]:
    """The distinct file months present, oldest first (one small value per month)."""
    rows = changes.select("file_month").where(F.col("file_month").isNotNull()).distinct().collect()
    return sorted(r["file_month"] for r in rows)


def replay_changes(sales: DataFrame, changes: DataFrame, months: Sequence[str]) -> DataFrame:
    """Apply every month in order, each to the previous result, as one plan.

    Equivalent to applying the months one after another: per id, the last
    line of the last month that touches it decides, so all months are
    resolved in a single shuffle by ranking lines on (file_month, line_no).
    """
    wanted = changes.where(F.col("file_month").isin(list(months))
                           & F.col("transaction_unique_identifier").isNotNull())
    return apply_changes(sales, wanted, "transaction_unique_identifier", "record_status",
                         ["file_month", "line_no"], SALE_FIELDS)


# ---------------------------------------------------------------- the housing star load
def housing_star(spark: SparkSession, raw: DataFrame, grid: DataFrame, districts: DataFrame,
                 root: str) -> DataFrame:
    """Build, write, load and gate the house-sales star; return the loaded sale fact.

    Sales are staged as Parquet partitioned by year and month, the property,
    property-type, date and postcode dimensions as plain Parquet, which
    keeps line breaks, quotes and nulls as they are.  Each staged table is then loaded into a typed warehouse
    table by column name (never by position), and the run fails when any
    loaded table is empty.
    """
    staged = f"{root}/files"
    # The per-id cleaned sales feed both the fact and the property-type
    # table, so they are computed once and kept for this job.
    decoded = decoded_sales(raw).persist(StorageLevel.MEMORY_AND_DISK)
    write_parquet_partitioned(star_sales(raw, decoded), f"{staged}/sale", ["year", "month"], within=["id"])
    outputs = {
        "property": (dim_property(raw), PROPERTY),
        "property_type": (property_types(decoded), PROPERTY_TYPES),
        "date": (dim_date(raw), DATE_DIM),
        "postcode": (dim_postcode(grid, districts), POSTCODE),
    }
    for name, (df, _) in outputs.items():
        write_parquet(df, f"{staged}/{name}")
    decoded.unpersist()
    specs = {"sale": SALE, **{name: schema for name, (_, schema) in outputs.items()}}
    warehouse = f"{root}/warehouse"
    for name, schema in specs.items():
        load_dimension(conform(spark.read.parquet(f"{staged}/{name}"), schema), warehouse, name, schema=schema)
    loaded = {name: spark.read.parquet(table_path(warehouse, name)) for name in specs}
    enforce(check_not_empty(loaded))
    return loaded["sale"].select(*SALE.fieldNames())
