"""Loading delivered sale files: every row ends in the typed sale table or, with reasons, in quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import normalise_postcode, strip_braces
from starloom.plans.housing import SALE_FIELDS
from starloom.schemas import LOADED_SALES
from starloom.session import new_run_dir
from starloom.sinks.tables import append_rows
from starloom.sources.files import read_csv_named

# Longest id and postcode that the sale table takes.
ID_LENGTH, POSTCODE_LENGTH = 36, 7
DATE_FORMAT = "yyyy-MM-dd HH:mm"


def typed_sale() -> dict[str, Column]:
    """The columns of the sale table that differ from the file's text."""
    whole = F.when(F.col("price").rlike(r"^[+-]?[0-9]+\z"), F.col("price"))
    written = F.when(F.col("date_of_transfer").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d\z"), F.col("date_of_transfer"))
    return {
        "id": strip_braces("transaction_unique_identifier"),
        "price": whole.try_cast("int"),
        "date": F.to_date(F.try_to_timestamp(written, F.lit(DATE_FORMAT))),
        "postcode": normalise_postcode("postcode"),
    }


def refusal_reasons() -> Column:
    """The rules that a row of text breaks, joined by commas; empty for a row that can be loaded."""
    sale = typed_sale()
    broken = {
        "id": sale["id"].isNull() | (F.length(sale["id"]) > ID_LENGTH),
        "price": sale["price"].isNull(),
        "date": sale["date"].isNull(),
        "postcode": sale["postcode"].isNull() | (F.length(sale["postcode"]) > POSTCODE_LENGTH),
    }
    return F.concat_ws(",", *[F.when(wrong, F.lit(name)) for name, wrong in broken.items()])


def load_sale_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Add the headerless CSV files under ``path`` to the sale table under ``root``; return the refused rows.

    The fifteen fields are taken by position.  The files are parsed once:
    their rows are kept as text with the reasons against them, from which the
    ``sales`` and ``quarantine`` tables are filled.
    """
    staged = new_run_dir(spark, "sale_files")
    read_csv_named(spark, path, SALE_FIELDS).withColumn("reasons", refusal_reasons()).write.parquet(staged)
    rows = spark.read.parquet(staged)
    append_rows(rows.where("reasons = ''").withColumns(typed_sale()), root, "sales", LOADED_SALES)
    refused = rows.where("reasons != ''")
    append_rows(refused, root, "quarantine")
    return refused
