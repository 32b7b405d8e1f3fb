"""The current-budget table: budget change events merged by campaign.

Merging keeps, per campaign, the non-null update with the greatest
(updated_at, update_id). That choice is associative, commutative and
idempotent, so replayed events, reruns and any split into batches leave the
same table. Each merge writes a new version folder and then moves a small
pointer file, so readers never see a half-written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.sources.files import read_text, write_text

COLUMNS = ["campaign_id", "budget", "updated_at", "update_id"]


def latest_updates(events: DataFrame) -> DataFrame:
    u = events.dropDuplicates(["update_id"]).filter(F.col("budget").isNotNull())
    best = F.max_by(F.struct(*COLUMNS[1:]), F.struct("updated_at", "update_id"))
    return u.groupBy("campaign_id").agg(best.alias("b")).select(
        "campaign_id", "b.budget", "b.updated_at", "b.update_id")


class BudgetTable:
    POINTER = "_CURRENT"

    def __init__(self, path: str):
        self.path = path

    def _current(self, spark: SparkSession) -> str | None:
        name = read_text(spark, os.path.join(self.path, self.POINTER))
        return os.path.join(self.path, name.strip()) if name else None

    def read(self, spark: SparkSession) -> DataFrame:
        cur = self._current(spark)
        if cur is None:
            return spark.createDataFrame([], "campaign_id string, budget double, updated_at timestamp_ntz, "
                                             "update_id bigint")
        return spark.read.parquet(cur)

    def upsert(self, spark: SparkSession, events: DataFrame) -> None:
        incoming = latest_updates(events).select(*COLUMNS)
        merged = latest_updates(self.read(spark).unionByName(incoming).withColumn("source", F.lit(None)))
        version = f"v-{uuid.uuid4().hex[:12]}"
        merged.select(*COLUMNS).write.mode("overwrite").parquet(os.path.join(self.path, version))
        write_text(spark, os.path.join(self.path, self.POINTER), version)
