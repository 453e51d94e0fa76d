"""Join helpers: exact multi-key matches, single-match lookups, code lookups
and star widening.

No join here forces a broadcast.  Adaptive execution picks one at run time
from measured shuffle sizes, and splits skewed partitions of a sort-merge
join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.relational import dedupe_by_key

def match_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
             how: str = "inner") -> DataFrame:
    """Equi-join on several (left column, right column) pairs; null never matches."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return left.join(right, on=cond, how=how)


def lookup_first_match(rows: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]],
                       order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """Per-row lookup that takes one catalog match and never fans out.

    The catalog is first reduced to one row per join key (the first in
    ``order``), then left-joined, so the row count of ``rows`` is kept and
    a miss gives nulls in the ``take`` columns.
    """
    keys = [r for _, r in on]
    one = dedupe_by_key(catalog.select(*keys, *[c for c in order if c not in keys],
                                       *[c for c in take if c not in keys and c not in order]),
                        keys, order, keep="first")
    one = one.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], *take)
    joined = match_on(rows, one, [(l, f"_lk_{r}") for l, r in on], how="left")
    return joined.drop(*[f"_lk_{k}" for k in keys])


def enrich_from_lookup(df: DataFrame, lookup: DataFrame, df_code: str, lookup_code: str,
                       lookup_value: str, out_col: str, order: Sequence[str] | None = None) -> DataFrame:
    """Code to name from a lookup table; null on a miss.

    A code repeated in the lookup resolves to its last row in ``order``
    (the newer name).
    """
    one = dedupe_by_key(lookup.select(lookup_code, lookup_value, *(order or [])),
                        lookup_code, order or [lookup_value], keep="last")
    one = one.select(F.col(lookup_code).alias("_code"), F.col(lookup_value).alias(out_col))
    return (df.join(one, df[df_code] == F.col("_code"), "left")
            .drop("_code"))


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str | Sequence[str]]],
              how: str = "left") -> DataFrame:
    """Widen a fact with dimensions joined on their keys (left joins keep every fact row)."""
    out = fact
    for dim, key in dimensions:
        out = out.join(dim, on=[key] if isinstance(key, str) else list(key), how=how)
    return out
