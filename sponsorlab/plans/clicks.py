"""Jobs that prepare impressions for click models, and explain clicks."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions import timeparts as TP
from sponsorlab.functions.numeric import clip
from sponsorlab.operators import scoring as S
from sponsorlab.plans.features import SPLITS, require_splits, split_counts
from sponsorlab.session import checkpointed, run_dir
from sponsorlab.sources.tables import nan_to_null, read_distinct

MOST_STARS = 5.0
EVENING = 2
DRIVERS = ["ad_position", "cuisine_match", "time_of_day", "day_of_week", "restaurant_cuisine", "restaurant_city"]


def _folded(col) -> Column:
    return F.lower(TX.strip_ws(col))


def click_features(spark: SparkSession, root: str) -> DataFrame:
    """Every impression of a known split with its restaurant, calendar and taste features.

    ``cuisine_match`` tells whether one of the restaurant's categories is the cuisine
    that the user likes best. Impressions stay whatever is unknown about them.
    """
    shown = read_distinct(spark, root, "impressions", where=F.col("split").isin(*SPLITS))
    businesses = read_distinct(spark, root, "businesses")
    facts = businesses.select("business_id", clip(F.col("stars") / MOST_STARS, 0.0, 1.0).alias("norm_rating"),
                              F.transform(F.split("categories", ","), _folded).alias("served"))
    tastes = read_distinct(spark, root, "user_preferences").select(
        "user_id", _folded("preferred_cuisine").alias("liked")).filter("liked <> ''")
    rows = S.impression_tokens(shown, businesses).join(facts, "business_id", "left").join(tastes, "user_id", "left")
    match = F.coalesce(F.array_contains("served", F.col("liked")), F.lit(False))
    return rows.select(
        "impression_id", "ts", "user_id", "business_id", "restaurant_city", "restaurant_cuisine", "campaign_id",
        "campaign_city", "campaign_cuisine", TP.time_of_day("ts").alias("time_of_day"),
        TP.day_of_week("ts").alias("day_of_week"), "ad_position", "bid_amount",
        F.coalesce("norm_rating", F.lit(0.0)).alias("norm_rating"),
        F.coalesce(nan_to_null("price_distance"), F.lit(0.0)).alias("price_distance"), match.cast("int").alias("cuisine_match"),
        (TP.time_of_day("ts") == EVENING).cast("int").alias("is_evening"), TP.is_weekend("ts").alias("is_weekend"),
        "click", "split")


def ctr_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The click model's training table, written in one pass with a folder per split;
    fails if a split is empty."""
    path = os.path.join(run_dir(spark, "ctr_training_table"), "impressions")
    features = click_features(spark, root)
    features.write.partitionBy("split").parquet(path)
    written = spark.read.schema(features.schema).parquet(path)
    require_splits(split_counts(written))
    return written.select(*features.columns)


def click_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Click rate of every value of six drivers, and its lift over what the ad positions
    alone make expect. Impressions are first counted by all drivers together, so
    only the counts are spread over the drivers."""
    kinds = checkpointed(click_features(spark, root).groupBy(*DRIVERS).agg(
        F.count(F.lit(1)).alias("impressions"), F.coalesce(F.sum("click"), F.lit(0)).alias("clicks")))
    rates = kinds.groupBy("ad_position").agg((F.sum("clicks") / F.sum("impressions")).alias("rate"))
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).cast("string").alias("value")) for d in DRIVERS]))
    spread = kinds.join(rates, "ad_position").select(
        values.alias("d"), "impressions", "clicks", (F.col("impressions") * F.col("rate")).alias("expected"))
    totals = spread.groupBy("d.driver", "d.value").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("expected").alias("expected_clicks"))
    return totals.select(
        "driver", "value", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"), "expected_clicks",
        F.when(F.col("expected_clicks") > 0, F.col("clicks") / F.col("expected_clicks")).alias("lift"))


HISTORIES = {"business": ["business_id"], "campaign": ["campaign_id"], "user": ["user_id"],
             "user_cuisine": ["user_id", "campaign_cuisine"]}


def click_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks on earlier dates of the same business, campaign, user, and
    user with that cuisine. Days are summed up before anything is put in order, so a
    key with very many impressions has one row per day there."""
    rows = read_distinct(spark, root, "impressions").select(
        "impression_id", "business_id", "campaign_id", "user_id", "campaign_cuisine", "click", F.to_date("ts").alias("day"))
    rows = out = checkpointed(rows)
    for name, keys in HISTORIES.items():
        earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = rows.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("click").alias("k"))
        past = days.filter(" and ".join(f"{key} is not null" for key in keys)).select(
            *keys, "day", F.sum("n").over(earlier).alias(f"{name}_impressions"), F.sum("k").over(earlier).alias(f"{name}_clicks"))
        out = out.join(past, [*keys, "day"], "left")
    counts = [f"{name}_{what}" for name in HISTORIES for what in ("impressions", "clicks")]
    return out.select("impression_id", *counts).na.fill(0)
