"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, path: str) -> DataFrame:
    """One row (node, component) for every node of ``edges`` (a, b), both 64-bit hashes.

    Every node moves to the least of itself and its neighbours and edges
    follow, until none is left; then the moves are chained.  As nodes are
    hashes, their order is random and a round removes a constant share of
    them.  A node with a million edges is a grouped minimum.  Each round is a
    table below ``path``, so a lost executor costs one round at most.
    """
    spark, moves = edges.sparkSession, []
    edges = edges.where("a != b").select("a", "b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).write.parquet(f"{path}/moves{len(moves)}")
        move = spark.read.parquet(f"{path}/moves{len(moves)}")
        if move.isEmpty():
            break
        moves.append(move)
        moved = edges.join(move, "a").select(F.col("to").alias("from"), "b")
        moved = moved.join(move.select(F.col("a").alias("b"), F.col("to").alias("until")), "b")
        moved.where(F.col("from") != F.col("until")).select(
            F.least("from", "until").alias("a"), F.greatest("from", "until").alias("b")
        ).distinct().write.parquet(f"{path}/edges{len(moves)}")
        edges = spark.read.parquet(f"{path}/edges{len(moves)}")
    if not moves:
        return move.select(F.col("a").alias("node"), F.col("to").alias("component"))
    found = moves[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for move in moves[1:]:
        step = move.select(F.col("a").alias("component"), "to")
        found = found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
