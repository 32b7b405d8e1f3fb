"""Auction jobs over the logged candidates: ranking, pricing, clearing and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlab.operators import auction as A
from sponsorlab.sources.tables import current_budgets, load_candidates, read_distinct, read_table


def rank_ads(spark: SparkSession, root: str) -> DataFrame:
    """Eligible candidates of every request in rank order, position from 1."""
    ranked = A.rank_ads(load_candidates(spark, root))
    return ranked.select("request_id", "cand_seq", "campaign_id", "bid", "predicted_ctr", "score", "position")


def budget_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose campaign still has budget; unbudgeted campaigns stay."""
    cands = read_distinct(spark, root, "auction_candidates")
    budgets = current_budgets(read_table(spark, root, "budget_updates"))
    out = A.budget_eligibility(cands, budgets)
    return out.select("request_id", "cand_seq", "campaign_id", "bid", "predicted_ctr", "budget")


def gsp_prices(spark: SparkSession, root: str) -> DataFrame:
    """Second-price per-click prices of every ranked candidate, no slot limit."""
    priced = A.gsp_prices(load_candidates(spark, root))
    return priced.select("request_id", "cand_seq", "campaign_id", "position", "bid", "price")


def _three_slot_wins(spark: SparkSession, root: str) -> DataFrame:
    return A.clear_auctions(load_candidates(spark, root), slots=3)


def clear_auctions(spark: SparkSession, root: str) -> DataFrame:
    """Winners of every request with three slots and no budgets."""
    return _three_slot_wins(spark, root).select(
        "request_id", "cand_seq", "campaign_id", "business_id", "position", "bid", "predicted_ctr", "price")


def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-campaign spend and return of three-slot unbudgeted clearing."""
    campaigns = read_distinct(spark, root, "campaigns")
    return A.campaign_summary(_three_slot_wins(spark, root), campaigns)


def platform_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Platform totals of three-slot unbudgeted clearing."""
    return A.platform_metrics(campaign_summary(spark, root))
