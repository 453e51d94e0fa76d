"""Results do not depend on partitioning, and a hot key gives exact results."""

import random

import pytest

from starloom.jobs import music


@pytest.mark.parametrize("name", ["fact_plays_lookup", "user_level_changes", "dim_users_upserted",
                                  "session_summary"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(repr, getattr(music, name)(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def _brute_force_levels(rows):
    """Level periods computed directly from the ordered plays of each user."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, plays in by_user.items():
        plays.sort(key=lambda r: (r[1], r[2], r[3]))
        starts = [p for i, p in enumerate(plays) if i == 0 or plays[i - 1][4] != p[4]]
        for i, p in enumerate(starts):
            nxt = starts[i + 1][1] if i + 1 < len(starts) else None
            out.append((user, p[4], p[1], nxt))
    return sorted(out, key=repr)
