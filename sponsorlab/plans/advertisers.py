"""Reports for advertisers: what other bids would bring, whom they meet, and what they spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sponsorlab.operators import auction as A
from sponsorlab.sources.tables import load_candidates, read_distinct, read_table

BID_FACTORS = [0.7, 1.0, 1.3]
SLOTS = 3


def campaign_bid_landscape(spark: SparkSession, root: str) -> DataFrame:
    """Wins, expected clicks and spend of every campaign if it alone had bid less or more.

    A request is cleared once with the logged bids, and again for each campaign in it and each
    other factor. These variants are made after the log is partitioned by request, so only
    the totals are shuffled.
    """
    cands = A.eligible(load_candidates(spark, root)).select("request_id", "cand_seq", "campaign_id", "bid", "predicted_ctr")
    entered = cands.select("request_id", "campaign_id").distinct().groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("requests"))
    rivals = F.collect_set("campaign_id").over(Window.partitionBy("request_id"))
    # With the logged bids, the auction is the same for all its campaigns: it has no bidder.
    logged = F.array(F.struct(F.lit(None).cast("string").alias("bidder"), F.lit(1.0).alias("factor")))
    factors = F.array(*[F.lit(f) for f in BID_FACTORS if f != 1.0])
    changed = F.flatten(F.transform("rivals", lambda rival: F.transform(
        factors, lambda factor: F.struct(rival.alias("bidder"), factor.alias("factor")))))
    variants = (cands.withColumn("rivals", rivals).withColumn("variant", F.explode(F.concat(logged, changed)))
                .select("request_id", "cand_seq", "campaign_id", "bid", "predicted_ctr", "variant.*")
                .withColumn("bid", F.when(F.col("campaign_id") == F.col("bidder"), F.col("bid") * F.col("factor"))
                            .otherwise(F.col("bid"))))
    ranked = A.rank_ads(variants, by=("request_id", "bidder", "factor"))
    won = A.price_ranked(ranked, slots=SLOTS).filter("bidder is null or campaign_id = bidder").groupBy("campaign_id", "factor").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("predicted_ctr").alias("expected_clicks"), F.sum("price").alias("spend"))
    worth = read_distinct(spark, root, "campaigns").select("campaign_id", "value_per_click")
    rows = entered.withColumn("factor", F.explode(F.array(*[F.lit(f) for f in BID_FACTORS]))).join(
        won, ["campaign_id", "factor"], "left").na.fill(0, ["impressions", "expected_clicks", "spend"]).join(
        worth, "campaign_id", "left")
    revenue = F.col("expected_clicks") * F.coalesce("value_per_click", F.lit(A.DEFAULT_VALUE_PER_CLICK))
    return rows.select("campaign_id", "factor", "requests", "impressions", "expected_clicks", "spend",
                       revenue.alias("revenue"), (revenue - F.col("spend")).alias("profit"))


def auction_insights(spark: SparkSession, root: str) -> DataFrame:
    """For every two campaigns that met in auctions: how often, who stood above, who won
    where the other did not, and whose bids set the other's prices."""
    ranked = A.rank_ads(load_candidates(spark, root)).select(
        "request_id", "campaign_id", "bid", "predicted_ctr", "position", "next_score",
        F.lead("campaign_id").over(Window.partitionBy("request_id").orderBy("position")).alias("follower"))
    # A request holds a handful of candidates, so its campaigns fit into one array.
    places = ranked.groupBy("request_id", "campaign_id").agg(F.min("position").alias("place"))
    met = places.groupBy("request_id").agg(F.collect_list(F.struct("campaign_id", "place")).alias("rivals"))
    pairs = met.select(F.explode("rivals").alias("own"), "rivals").select("own", F.explode("rivals").alias("rival"))
    meetings = pairs.select(
        F.col("own.campaign_id").alias("campaign_id"), F.col("rival.campaign_id").alias("rival_id"), F.lit(1).alias("shared"),
        (F.col("rival.place") < F.col("own.place")).cast("int").alias("above"),
        ((F.col("rival.place") <= SLOTS) & (F.col("own.place") > SLOTS)).cast("int").alias("only"),
        F.lit(0).alias("prices"), F.lit(0.0).alias("spend"))
    followed = A.price_ranked(ranked, slots=SLOTS).filter((F.col("position") < SLOTS) & (F.col("follower") != F.col("campaign_id")))
    priced = followed.select("campaign_id", F.col("follower").alias("rival_id"), F.lit(0).alias("shared"), F.lit(0).alias("above"),
                             F.lit(0).alias("only"), F.lit(1).alias("prices"), F.col("price").alias("spend"))
    totals = meetings.unionByName(priced).groupBy("campaign_id", "rival_id").agg(
        F.sum("shared").alias("shared_requests"), F.sum("above").alias("rival_above"), F.sum("only").alias("rival_only"),
        F.sum("prices").alias("prices_set"), F.sum("spend").alias("spend_set"))
    # A campaign meets itself in every request that it enters.
    entered = F.max(F.when(F.col("campaign_id") == F.col("rival_id"), F.col("shared_requests"))).over(
        Window.partitionBy("campaign_id"))
    return totals.withColumn("overlap_rate", F.col("shared_requests") / entered).filter("campaign_id <> rival_id").select(
        "campaign_id", "rival_id", "shared_requests", "overlap_rate", "rival_above", "rival_only", "prices_set", "spend_set")


def budget_statement(spark: SparkSession, root: str) -> DataFrame:
    """Wins and spend per campaign and day, with the budget that was in force at its end.
    Notices and updates are summed up by day before days are put in order."""
    late = F.to_date("received_ts") > F.to_date("event_ts")
    spent = read_distinct(spark, root, "win_notices").groupBy("campaign_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("wins"), F.sum("price").alias("spend"),
        F.sum(F.when(late, F.col("price")).otherwise(0.0)).alias("late_spend"))
    changed = read_table(spark, root, "budget_updates").filter("budget is not null").groupBy(
        "campaign_id", F.to_date("updated_at").alias("day")).agg(
        F.max_by("budget", F.struct("updated_at", "update_id")).alias("new_budget"))
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = spent.join(changed, ["campaign_id", "day"], "full").select(
        "*", F.sum("spend").over(so_far).alias("total_spend"),
        F.last("new_budget", ignorenulls=True).over(so_far).alias("budget")).filter("wins is not null")
    over = F.greatest(F.col("total_spend") - F.greatest("budget", F.lit(0.0)), F.lit(0.0))
    return days.select(
        "campaign_id", "day", "wins", "spend", "late_spend", "total_spend", "budget",
        F.when(F.col("budget") > 0, F.col("total_spend") / F.col("budget")).alias("budget_utilization"),
        F.when(F.col("budget").isNotNull(), over).alias("overspend"))
