"""The published sales table month by month: earlier tables stay readable, and every sale keeps its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import is_whole_number
from starloom.functions.time import parse_date
from starloom.operators.relational import dedupe_by_key
from starloom.plans.housing import SALE_FIELDS, apply_month, change_months
from starloom.sinks.files import write_parquet_partitioned
from starloom.sinks.tables import current_table, switch_table, table_versions

ID = "transaction_unique_identifier"


def publish_months(spark: SparkSession, base: DataFrame, changes: DataFrame, root: str) -> None:
    """Write the sales table anew for the base and for each change file's month, and switch to each in turn.

    Months that were published before are left alone, so a stopped run goes on
    where it ended and applying a month again changes nothing.
    """
    published = {row.label for row in table_versions(spark, root, "sales").collect()}
    if "" not in published:
        switch_table(base, root, "sales", 0, label="")
    for number, month in enumerate(change_months(changes), 1):
        if month not in published:
            switch_table(apply_month(current_table(spark, root, "sales"), changes, month), root, "sales", number, label=month)


def sales_as_of(spark: SparkSession, root: str, month: str = "") -> DataFrame:
    """The table as published for a month; without one, the table before any change file."""
    return current_table(spark, root, "sales", label=month)


def sale_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per sale and unbroken run of monthly tables in which its fields stay the same.

    valid_from is the month whose file brought the version (null for the
    base), valid_to the month whose file replaced or removed it (null while it
    stands).  A month's last line for a sale decides, so the work grows with
    the sales and change lines, not with the months' tables.
    """
    lines = changes.where(F.col(ID).isNotNull() & F.col("file_month").isNotNull())
    lines = dedupe_by_key(lines.select(ID, "file_month", "line_no", "record_status", *[f for f in SALE_FIELDS if f != ID]),
                          [ID, "file_month"], ["line_no"], keep="last")
    fields = F.struct(*[F.col(f) for f in SALE_FIELDS if f != ID])
    states = base.select(ID, F.lit(None).cast("string").alias("valid_from"), fields.alias("sale")).unionByName(
        lines.select(ID, F.col("file_month").alias("valid_from"),
                     F.when(F.col("record_status").isin("A", "C"), fields).alias("sale")))
    in_order = Window.partitionBy(ID).orderBy(F.col("valid_from").asc_nulls_first())
    # a sale that isn't there has no fields, before its first state too
    changed = states.withColumn("before", F.lag("sale").over(in_order)).where(~F.col("sale").eqNullSafe(F.col("before")))
    versions = changed.withColumn("valid_to", F.lead("valid_from").over(in_order)).where(F.col("sale").isNotNull())
    return versions.select(ID, "valid_from", "valid_to", "sale.*")


def publish_district_prices(base: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Write sales and mean price per district and year as of each month; return what each month's file revised.

    The figures go to ``root``/figures, partitioned by file_month.  A sale's
    versions say when it enters and leaves a district and year, so the months'
    tables aren't built or compared: running sums over these steps give the
    figures before and after each month.
    """
    spark, area = base.sparkSession, ["district", "year"]
    price = F.when(is_whole_number("price"), F.col("price")).try_cast("bigint")
    versions = sale_versions(base, changes).select(
        "district", F.year(parse_date("date_of_transfer")).alias("year"), price.alias("price"), "valid_from", "valid_to")
    versions = versions.where("district IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL")
    enters = versions.select(*area, F.col("valid_from").alias("file_month"), F.lit(1).alias("sales"), "price")
    leaves = versions.where("valid_to IS NOT NULL").select(*area, F.col("valid_to").alias("file_month"), F.lit(-1).alias("sales"), (-F.col("price")).alias("price"))
    steps = enters.unionByName(leaves).groupBy(*area, "file_month").agg(F.sum("sales").alias("sales"), F.sum("price").alias("total"))
    # an area has a row for each month at most
    so_far = Window.partitionBy(*area).orderBy(F.col("file_month").asc_nulls_first())
    steps.select(
        *area, "file_month", "sales", "total", F.sum("sales").over(so_far).alias("sales_after"), F.sum("total").over(so_far).alias("total_after"),
        F.lead("file_month").over(so_far).alias("until")).write.parquet(f"{root}/steps")
    steps = spark.read.parquet(f"{root}/steps")

    months = F.array(*[F.lit(month) for month in change_months(changes)]).cast("array<string>")
    standing = F.filter(months, lambda m: (m >= F.coalesce("file_month", F.lit(""))) & (F.col("until").isNull() | (m < F.col("until"))))
    mean_after = F.try_divide("total_after", "sales_after").cast("double")
    figures = steps.where("sales_after > 0").select(
        *area, F.col("sales_after").alias("sales"), mean_after.alias("mean_price"), F.explode(standing).alias("file_month"))
    write_parquet_partitioned(figures, f"{root}/figures", ["file_month"], within=area)

    before = F.col("sales_after") - F.col("sales")
    return steps.where("file_month IS NOT NULL AND (sales != 0 OR total != 0)").select(
        "file_month", *area, before.alias("sales_before"), "sales_after",
        F.try_divide(F.col("total_after") - F.col("total"), before).cast("double").alias("mean_before"), mean_after.alias("mean_after"))
