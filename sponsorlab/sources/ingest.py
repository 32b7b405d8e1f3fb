"""Landing jobs: raw dumps into typed, deduplicated tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions.timeparts import parse_datetime
from sponsorlab.sources.files import path_exists
from sponsorlab.sources.schemas import SCHEMAS

SPLITS = ["train", "val", "test"]


def read_dump(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw dump with its declared schema: Parquet (``name.parquet``) or JSON
    lines (``name.json``). A missing path is an error."""
    path = os.path.join(root, f"{name}.{'json' if fmt == 'json' else 'parquet'}")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"dump {name!r} not found at {path}")
    reader = spark.read.schema(SCHEMAS[name])
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def ingest_restaurant_tables(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write restaurant businesses (city cleaned), their reviews (copies once,
    dates parsed; unparseable dates quarantined with a reason) and the users
    who wrote a kept review (signup parsed). Returns the written business table."""
    biz = read_dump(spark, root, "businesses", fmt)
    reviews = read_dump(spark, root, "reviews", fmt)
    users = read_dump(spark, root, "users", fmt)
    rest = biz.filter(TX.is_restaurant("categories")).dropDuplicates(["business_id"]) \
        .withColumn("city", TX.clean_city("city"))
    rest.write.mode("overwrite").parquet(os.path.join(out, "businesses"))
    kept_biz = spark.read.parquet(os.path.join(out, "businesses"))
    r = (reviews.dropDuplicates(["review_id"]).join(kept_biz.select("business_id"), "business_id", "left_semi")
         .withColumn("review_ts", parse_datetime("date")))
    r.filter(F.col("review_ts").isNull()).drop("review_ts").withColumn(
        "reason", F.when(F.col("date").isNull() | (F.col("date") == ""), F.lit("missing_date"))
        .otherwise(F.lit("unparseable_date"))).write.mode("overwrite").parquet(os.path.join(out, "quarantine_reviews"))
    good = r.filter(F.col("review_ts").isNotNull()).withColumn("date", F.col("review_ts")).drop("review_ts")
    good.write.mode("overwrite").parquet(os.path.join(out, "reviews"))
    kept_reviews = spark.read.parquet(os.path.join(out, "reviews"))
    u = (users.dropDuplicates(["user_id"]).join(kept_reviews.select("user_id"), "user_id", "left_semi")
         .withColumn("member_since", parse_datetime("member_since")))
    u.write.mode("overwrite").parquet(os.path.join(out, "users"))
    return kept_biz


def write_split_tables(impressions: DataFrame, out: str) -> DataFrame:
    """Deduplicated train, val and test tables partitioned by day; rows with an
    unknown split or no label are quarantined. Overwrites on rerun; fails when
    a split is empty. Returns the three written tables together."""
    spark = impressions.sparkSession
    i = impressions.dropDuplicates(["impression_id"]).withColumn("day", F.to_date("ts"))
    reason = (F.when(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False)), F.lit("unknown_split"))
              .when(F.col("click").isNull(), F.lit("missing_label")))
    tagged = i.withColumn("__reason", reason).cache()
    tagged.filter(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason") \
        .write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    kept = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    counts = {r["split"]: r["n"] for r in kept.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [s for s in SPLITS if not counts.get(s)]
    if empty:
        tagged.unpersist()
        raise ValueError(f"empty split(s): {', '.join(empty)}")
    for s in SPLITS:
        kept.filter(F.col("split") == s).write.mode("overwrite").partitionBy("day").parquet(os.path.join(out, s))
    tagged.unpersist()
    cols = impressions.columns + ["day"]
    parts = [spark.read.parquet(os.path.join(out, s)).select(*cols) for s in SPLITS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
