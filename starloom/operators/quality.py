"""Data-quality checks.

Every check returns rows of ``(table_name, check_name, violations, passed)``
so that checks over many tables union into one report, computed as one
Spark job.  ``enforce`` turns a report into a failed run.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _report(df: DataFrame, table: str, check: str, violations: Column) -> DataFrame:
    return (df.agg(violations.cast("bigint").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """violations = 1 for a table with no rows.

    Each table is probed with ``limit(1)``, so no table is counted in full.
    """
    return union_reports([
        _report(df.limit(1), name, "not_empty",
                F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)))
        for name, df in tables.items()])


def _count_failures(df: DataFrame, table: str, failures: dict[str, Column]) -> DataFrame:
    """One row per named condition with the rows that meet it, all counted in one scan."""
    counts = [F.struct(F.lit(name).alias("check_name"), F.count_if(cond).alias("violations"))
              for name, cond in failures.items()]
    return (df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
            .select(F.lit(table).alias("table_name"), "check_name", "violations",
                    (F.col("violations") == 0).alias("passed")))


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Null count of each required column, in one scan of the table."""
    return _count_failures(df, table, {f"not_null:{c}": F.col(c).isNull() for c in cols})


def check_unique(df: DataFrame, table: str, key: Sequence[str] | Column,
                 key_names: Sequence[str] | None = None, check: str = "unique") -> DataFrame:
    """Number of key values found on two or more distinct rows.

    Exact repeated rows count once and null keys are ignored.  Rows are told
    apart by two 64-bit hashes of all their values, so only keys and hashes
    are shuffled and held, however wide the rows are.
    """
    keys = list(key) if not isinstance(key, Column) else [key.alias("_key")]
    names = key_names or [k if isinstance(k, str) else "_key" for k in keys]
    # -0.0 equals 0.0, and a null is told from the same null in another column
    values = [F.col(f"`{f.name}`") + F.lit(0.0) if f.dataType.typeName() in ("float", "double") else F.col(f"`{f.name}`") for f in df.schema]
    row = F.to_json(F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)]), {"ignoreNullFields": "false"})
    rows = df.select(*[F.col(k) if isinstance(k, str) else k for k in keys], row.alias("_row"))
    rows = rows.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
    rows = rows.select(*names, F.xxhash64("_row").alias("_h1"), F.xxhash64(F.lit(1), "_row").alias("_h2"))
    differ = [F.min(h) != F.max(h) for h in ("_h1", "_h2")]
    repeated = rows.groupBy(*names).agg((differ[0] | differ[1]).alias("_differ")).where("_differ")
    return _report(repeated, table, check, F.count(F.lit(1)))


def check_references(fact: DataFrame, table: str, fk: Column, dim_key: DataFrame,
                     column: str) -> DataFrame:
    """Referring rows (repeats included) whose non-empty key has no match.

    ``dim_key`` is a one-column frame of the referenced keys; it is made
    distinct before the anti join, so the join never fans out.
    """
    refs = fact.select(fk.alias("_fk")).where(F.col("_fk").isNotNull() & (F.col("_fk") != ""))
    keys = dim_key.toDF("_fk").where(F.col("_fk").isNotNull()).distinct()
    orphans = refs.join(keys, on="_fk", how="left_anti")
    return _report(orphans, table, f"refs:{column}", F.count(F.lit(1)))


def check_types(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """Count values that fail each named condition; null and "" always pass.

    ``checks`` maps a check name to a boolean column that is true for a
    violating value.  All checks of a table share one scan.
    """
    return _count_failures(df, table, checks)


class QualityError(RuntimeError):
    """Raised when an enforced check fails."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise naming the first failed check; return the report when all pass.

    Only the small report is collected to the driver.
    """
    rows = report.collect()
    for r in rows:
        if not r["passed"]:
            raise QualityError(
                f"data quality check failed: {r['table_name']} {r['check_name']} "
                f"({r['violations']} violations)")
    return report
