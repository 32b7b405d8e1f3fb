"""Joins whose plan depends on a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed

#: Rows of a few numbers each that may be copied to every executor: some tens of MB.
BROADCAST_ROWS = 1_000_000


def sized(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, written to the checkpoint folder and counted. Up to ``limit`` of
    them are marked for a broadcast join; more for a shuffled one, whatever Spark
    takes their size to be."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= limit else rows.hint("merge")


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text``. It tells documents apart that share an id or have none."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is not among the values of ``removed``'s ``doc_id``."""
    gone = sized(removed.select(F.col("doc_id").alias("removed_key")).distinct())
    return docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == gone["removed_key"], "left_anti")


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``removed``. Null ids stay."""
    gone = sized(removed.select(F.col("doc_id").alias("removed_id")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["removed_id"], "left_anti")
