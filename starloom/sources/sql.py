"""Run user SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``statement``.

    The statement is planned by Catalyst together with the frames' own
    plans, so filters and projections in it still reach the scans.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
