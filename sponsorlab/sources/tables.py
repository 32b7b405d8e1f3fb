"""Reading the listing-ad tables.

Every reader takes the folder that holds the tables and applies the declared
schema, so a changed file layout fails loudly instead of drifting silently.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.sources.files import path_exists
from sponsorlab.sources.schemas import ROW_KEYS, SCHEMAS, UNIQUE_TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")



def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; a missing path is an error, never an empty result."""
    path = table_path(root, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop replayed copies. Rows equal on the table's row key are equal
    everywhere, so deduplicating on the key alone is exact and cheaper.
    Tables whose key never repeats are returned as they are."""
    if name in UNIQUE_TABLES:
        return df
    return df.dropDuplicates(ROW_KEYS[name])


def read_distinct(spark: SparkSession, root: str, name: str, where: Column | None = None) -> DataFrame:
    """The table without replayed copies. Copies are equal in every column, so
    ``where`` applies to the scan, before anything is shuffled."""
    rows = read_table(spark, root, name)
    return distinct_rows(rows if where is None else rows.filter(where), name)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every listing request, to be joined by a shuffle: even a small file can hold more of
    them than fit into the memory of one process, as a broadcast needs."""
    return read_distinct(spark, root, "ad_requests").hint("merge")


def nan_to_null(col):
    """NaN compares above every number in Spark; turn it into a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


#: Candidates that one task should hold. Reports rank each of them some twenty times over.
CANDIDATES_PER_TASK = 100_000
#: Up to so many partitions, Spark writes the rows of a shuffle as they come. For more, a task
#: gathers all rows that it reads in memory, and it may read a whole file.
UNGATHERED_PARTITIONS = 200


def load_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Auction candidates with a declared schema, ids required, NaN scores as null,
    replayed rows once. Non-positive scores are kept for later operators to drop."""
    log = read_table(spark, root, "auction_candidates")
    tasks = log.count() // CANDIDATES_PER_TASK
    # Spark merges small partitions of a short log by itself.
    raw = log.repartition("request_id") if tasks <= 8 else log.repartition(min(tasks, UNGATHERED_PARTITIONS), "request_id")
    # The id check rides along the same scan: a row without ids fails the job
    # when it is read, instead of costing a separate pass over the log.
    missing = F.col("business_id").isNull() | F.col("campaign_id").isNull()
    raw = raw.withColumn("business_id", F.when(missing, F.raise_error(
        F.lit("auction_candidates has rows without business_id or campaign_id"))).otherwise(F.col("business_id")))
    # Copies share a request, so hashing on request_id alone both deduplicates
    # and leaves the rows where every per-request window needs them: one
    # shuffle for deduplication and ranking together.
    deduped = raw.dropDuplicates(["request_id", "cand_seq"])
    # A very long log is cut further once no task has much of it.
    dealt = deduped.repartition(tasks, "request_id") if tasks > UNGATHERED_PARTITIONS else deduped
    return dealt.withColumn("predicted_ctr", nan_to_null("predicted_ctr"))


def current_budgets(budget_updates: DataFrame) -> DataFrame:
    """Current budget per campaign: the non-null budget of the latest update by
    (updated_at, update_id). One hash aggregate with map-side combine, so a
    campaign with many updates never becomes a hot partition."""
    latest = (
        budget_updates.dropDuplicates(["update_id"])
        .filter(F.col("budget").isNotNull())
        .groupBy("campaign_id")
        .agg(F.max_by(F.struct("budget", "updated_at", "update_id"),
                      F.struct("updated_at", "update_id")).alias("u"))
    )
    return latest.select("campaign_id", F.col("u.budget").alias("budget"),
                         F.col("u.updated_at").alias("updated_at"), F.col("u.update_id").alias("update_id"))
