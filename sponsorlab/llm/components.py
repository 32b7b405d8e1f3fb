"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed


def _summary(links: DataFrame) -> tuple:
    """Count and order-free digest of a link table, to see whether it changed."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of a node to the smallest of them instead of to the node:
    the larger neighbours, or the smaller ones with the node itself."""
    if larger:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger:
        moved = sides.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = sides.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: all nodes that links
    connect share a root, the smallest of them.

    Alternates two star contractions (large-star and small-star) until every
    node hangs on its root. Each pass is an aggregate and a join on the node,
    never a group gathered in one task, and its result is written to the
    session's checkpoint folder, so lost executors cost one pass at most. The
    number of passes grows with the logarithm of the longest chain. Null ends
    and links of a node to itself are ignored; no links give no rows.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = checkpointed(ordered.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    before = _summary(current)
    while before[0]:
        current = checkpointed(_star(_star(current, larger=True), larger=False))
        after = _summary(current)
        if after == before:
            break
        before = after
    return (current.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
