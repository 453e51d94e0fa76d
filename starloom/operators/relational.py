"""Relational building blocks: projection, filters, type conformance,
deduplication, per-key extremes, counts, previews and surrogate keys.

Per-key "first" and "last" rows are computed with ``min``/``max`` over a
struct of (order columns, payload) inside ``groupBy``.  That aggregate is
partial on the map side, so one hot key costs one row per map task in the
shuffle instead of every row in one window partition.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import new_run_dir


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{new_name: old_name}``, in the given order."""
    return df.select(*[_q(old).alias(new) for new, old in mapping.items()])


def require_keys(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of the key columns is null."""
    cond = reduce(lambda a, b: a & b, [_q(c).isNotNull() for c in _names(cols)])
    return df.where(cond)


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose column is the empty string or null."""
    return df.where(_q(col) != "")


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def conform(df: DataFrame, schema: StructType, on_error: str = "null") -> DataFrame:
    """Cast columns, matched by name, to a declared schema.

    ``on_error='null'`` turns values that do not fit into null; ``'fail'``
    raises at run time instead.  Text to integer goes through double so
    that scientific notation such as '1.5E+3' is accepted.
    """
    out = []
    for field in schema.fields:
        c = _q(field.name)
        target = field.dataType.simpleString()
        if on_error == "fail":
            out.append(c.cast(field.dataType).alias(field.name))
            continue
        if target in ("int", "bigint", "smallint", "tinyint"):
            src = [f.dataType.simpleString() for f in df.schema.fields if f.name == field.name]
            if src and src[0] == "string":
                text = F.btrim(c)
                # plain digits directly: a double holds only 53 bits
                number = F.when(~F.isnan(text.try_cast("double")), text.try_cast("double"))
                c = F.coalesce(F.when(text.rlike(r"^[+-]?\d+$"), text).try_cast(field.dataType),
                               number.try_cast(field.dataType))
        out.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT over the given columns (does not make a key unique)."""
    return (df.select(*[_q(c) for c in cols]) if cols else df).distinct()


def dedupe_by_key(df: DataFrame, key, order: Sequence[str] | Sequence[Column],
                  keep: str = "first") -> DataFrame:
    """One row per key: the row that comes first (or last) in ``order``.

    Nulls in ``order`` never win: they sort after every value for
    ``first`` and before every value for ``last``.  Ties in ``order`` are
    broken by the remaining columns, so the result is deterministic.
    Implemented as a grouped ``min``/``max`` of a struct, which aggregates
    partially before the shuffle and is safe for hot keys.
    """
    key = _names(key)
    order_cols = [o if isinstance(o, Column) else _q(o) for o in order]
    payload = [c for c in df.columns if c not in key]
    ties = [_q(c) for c in payload]
    if keep == "first":
        order_cols = [x for oc in order_cols for x in (oc.isNull(), oc)]
        ties = [x for c in payload for x in (_q(c).isNull().alias(f"_n_{c}"), _q(c))]
    packed = F.struct(*[oc.alias(f"_o{i}") for i, oc in enumerate(order_cols)], *ties)
    agg = F.min(packed) if keep == "first" else F.max(packed)
    return (df.groupBy(*[_q(k) for k in key]).agg(agg.alias("_pick"))
            .select(*[_q(k) for k in key], *[F.col("_pick")[c].alias(c) for c in payload])
            .select(*[_q(c) for c in df.columns]))


def latest_per_key(df: DataFrame, key, ts: str) -> DataFrame:
    """Rows at their key's greatest ``ts``; ties all survive, null keys and times drop.

    The per-key maximum is a partial aggregate; joining it back on the key
    lets adaptive execution broadcast it or split a skewed key.
    """
    key = _names(key)
    clean = require_keys(df, key + [ts])
    latest = clean.groupBy(*key).agg(F.max(ts).alias("_max_ts"))
    return (clean.join(latest, on=key, how="inner")
            .where(F.col(ts) == F.col("_max_ts")).drop("_max_ts"))


def max_per_key(df: DataFrame, key, col: str, alias: str | None = None) -> DataFrame:
    """Greatest value of ``col`` per key."""
    return df.groupBy(*_names(key)).agg(F.max(col).alias(alias or col))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per named table with its row count, as a single job."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
             .select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None,
            nulls_last: bool = True) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, planned as a bounded sort)."""
    if not order:
        return df.limit(n)
    cols = [(_q(c).asc_nulls_last() if nulls_last else _q(c).asc_nulls_first()) for c in order]
    return df.orderBy(*cols).limit(n)


def sequence_key(df: DataFrame, order: Sequence[str], start: int = 1,
                 col_name: str = "id", partitions: int | None = None,
                 offset: int = 0) -> DataFrame:
    """Add consecutive integers ``start + offset``, ... in ``order``.

    ``order`` must be a total order (unique per row) for the numbering to
    be repeatable.  The rows are range-partitioned on the order, so every
    task holds a balanced slice no matter how skewed any order prefix is;
    each row's position within its slice comes from a per-partition
    counter and the slices' starting numbers from their sizes (a table with
    one row per partition).  The ranged rows, with their counters, are
    written once as Parquet under the shared work folder and read back, so
    counting and numbering see the same slices even though range bounds
    come from a sample.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[_q(c) for c in order])
              .sortWithinPartitions(*[_q(c) for c in order])
              .withColumn("_seq_mono", F.monotonically_increasing_id()))
    path = new_run_dir(spark, "sequence")
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    ranged = (ranged.withColumn("_seq_part", F.shiftright(F.col("_seq_mono"), 33))
              .withColumn("_seq_pos", F.col("_seq_mono").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = ranged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = sizes.select(
        "_seq_part",
        (F.sum("_seq_n").over(Window.orderBy("_seq_part")
                              .rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_seq_before"))
    # One row per partition: the size is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), on="_seq_part", how="inner")
    ident = (F.lit(start + offset) + F.coalesce(F.col("_seq_before"), F.lit(0))
             + F.col("_seq_pos")).cast("bigint")
    return numbered.select(ident.alias(col_name), *[_q(c) for c in df.columns])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
