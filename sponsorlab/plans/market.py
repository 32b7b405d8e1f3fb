"""Market-level auction jobs: policy comparisons, lift, weight sweeps,
budgeted clearing in request order, and the current-budget table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sponsorlab.operators import auction as A
from sponsorlab.operators.ledger import clear_budgeted
from sponsorlab.session import run_dir
from sponsorlab.sources.budgets import BudgetTable
from sponsorlab.sources.tables import current_budgets, load_candidates, read_distinct, read_requests, read_table


def _policy_totals(wins: DataFrame, by: list[str]) -> DataFrame:
    return wins.groupBy(*by).agg(
        F.count(F.when(F.col("position") == 1, F.col("request_id"))).alias("requests"), F.count(F.lit(1)).alias("impressions"),
        F.sum("price").alias("revenue"), F.sum("predicted_ctr").alias("expected_clicks"))


def auction_policy_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Platform revenue and expected clicks under quality, bid-only, CTR-only
    and random ranking with three slots. Also writes the per-day lift table
    and the quality-weight sweep beside it."""
    wins = A.clear_under_policies(load_candidates(spark, root))
    totals = _policy_totals(wins, ["policy"])
    every = Window.partitionBy()
    rr = F.max(F.when(F.col("policy") == "random", F.col("revenue"))).over(every)
    out = totals.withColumn("__rr", rr).select(
        "policy", F.col("requests").cast("bigint"), F.col("impressions").cast("bigint"), "revenue", "expected_clicks",
        (F.col("expected_clicks") / F.col("impressions")).alias("ctr"),
        F.when(F.col("__rr") != 0, (F.col("revenue") - F.col("__rr")) / F.col("__rr")).alias("lift_vs_random"))
    side = run_dir(spark, "auction_policy_analysis")
    daily_lift(spark, root).write.mode("overwrite").parquet(os.path.join(side, "daily_lift"))
    quality_weight_sweep(spark, root).write.mode("overwrite").parquet(os.path.join(side, "weight_sweep"))
    return out


def daily_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per request day: quality and random revenue and the lift."""
    cands = load_candidates(spark, root)
    wins = A.clear_under_policies(cands, policies=["quality", "random"])
    days = read_requests(spark, root).select("request_id", F.to_date("request_ts").alias("day"))
    revenues = ["quality_revenue", "random_revenue"]
    earned = wins.groupBy("request_id").agg(*[
        F.sum(F.when(F.col("policy") == name.removesuffix("_revenue"), F.col("price"))).alias(name) for name in revenues])
    # The log has more partitions than its requests need: both sides are dealt anew.
    per = earned.repartition("request_id").join(days.repartition("request_id"), "request_id").groupBy("day").agg(
        *[F.sum(name).alias(name) for name in revenues])
    return per.withColumn("lift", F.when(F.col("random_revenue") > 0, (F.col("quality_revenue") - F.col("random_revenue"))
                                         / F.col("random_revenue")))


def revenue_lift(spark: SparkSession, root: str) -> DataFrame:
    """Lift of quality over random ranking across daily replicates."""
    path = os.path.join(run_dir(spark, "revenue_lift"), "daily_lift")
    daily_lift(spark, root).write.mode("overwrite").parquet(path)
    d = spark.read.parquet(path).filter(F.col("lift").isNotNull())
    return d.agg(F.count(F.lit(1)).cast("bigint").alias("replicates"), F.avg("lift").alias("mean_lift"),
                 F.stddev_pop("lift").alias("std_lift"), F.min("lift").alias("min_lift"),
                 F.max("lift").alias("max_lift"))


SWEEP_WEIGHTS = [k / 20 for k in range(21)]


def quality_weight_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and click rate of three-slot auctions ranked on bid^(1-w) ctr^w."""
    wins = A.clear_weighted(load_candidates(spark, root), SWEEP_WEIGHTS)
    per = wins.groupBy("weight").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("impressions"),
                                     F.sum("predicted_ctr").alias("expected_clicks"))
    best = F.first("weight").over(Window.orderBy(F.col("revenue").desc(), F.col("weight").asc())
                                  .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per.withColumn("__bw", best).select(
        "weight", "revenue", F.col("impressions").cast("bigint"), "expected_clicks",
        (F.col("expected_clicks") / F.col("impressions")).alias("ctr"),
        (F.col("weight") == F.col("__bw")).alias("is_best"))


def clear_auction_batch(spark: SparkSession, root: str) -> DataFrame:
    """Budgeted second-price clearing of every request with its own slot
    count, charged in request order; writes the per-win ledger, the campaign
    summary and platform totals, and returns the campaign summary."""
    cands = load_candidates(spark, root).join(
        read_requests(spark, root).select("request_id", "n_slots"), "request_id")
    budgets = current_budgets(read_table(spark, root, "budget_updates"))
    out = run_dir(spark, "clear_auction_batch")
    ledger = clear_budgeted(cands, budgets)
    ledger.select("request_id", "cand_seq", "campaign_id", "position", "bid", "predicted_ctr", "price", "budget",
                  "charged", "balance_after").write.mode("overwrite").parquet(os.path.join(out, "ledger"))
    saved = spark.read.parquet(os.path.join(out, "ledger"))
    charged = saved.filter(F.col("charged"))
    summary = A.campaign_summary(charged, read_distinct(spark, root, "campaigns"), include_welfare=False)
    summary.write.mode("overwrite").parquet(os.path.join(out, "campaign_summary"))
    result = spark.read.parquet(os.path.join(out, "campaign_summary"))
    A.platform_metrics(result.withColumn("social_welfare", F.col("revenue"))).write.mode("overwrite").parquet(
        os.path.join(out, "platform_totals"))
    return result


def apply_budget_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merge the budget change events into a fresh current-budget table."""
    table = BudgetTable(os.path.join(run_dir(spark, "apply_budget_updates"), "current_budgets"))
    table.upsert(spark, read_table(spark, root, "budget_updates"))
    return table.read(spark)
