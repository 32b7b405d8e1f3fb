"""Generalized second-price auctions over whole candidate logs.

One request is one auction. Every operator here partitions by request_id only,
so a whole log clears with a single shuffle and one window, whatever the number
of requests. A request holds a handful of candidates, so no window partition
is ever large, even when one campaign bids in a third of all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESERVE_PRICE = 0.10
EPSILON = 0.01
DEFAULT_VALUE_PER_CLICK = 5.0


def eligible(candidates: DataFrame) -> DataFrame:
    """Candidates with a positive click estimate (null and NaN fail)."""
    ctr = F.col("predicted_ctr")
    return candidates.filter(ctr.isNotNull() & ~F.isnan(ctr) & (ctr > 0))


def quality_order(score: Column | None = None) -> list[Column]:
    """Rank order: score desc as exact doubles, then lower bid, then logged order."""
    score = F.col("score") if score is None else score
    return [score.desc(), F.col("bid").asc(), F.col("cand_seq").asc()]


def rank_ads(candidates: DataFrame, score: Column | None = None, order: list[Column] | None = None,
             by: tuple[str, ...] = ("request_id",), price_score: Column | None = None) -> DataFrame:
    """Add score, position (from 1) and next_score within each request.

    ``score`` defaults to bid * predicted_ctr; ``order`` defaults to the quality
    order on that score. ``price_score`` (default: the score) is what the next
    ad's price is computed from; ``next_score`` is its value one position down,
    taken in the same window as the position so ranking costs one sort. Extra
    ``by`` columns (a policy, a weight) rank several variants in one pass.
    """
    score = (F.col("bid") * F.col("predicted_ctr")) if score is None else score
    df = eligible(candidates).withColumn("score", score)
    if price_score is not None:
        df = df.withColumn("price_score", price_score)
    order = quality_order() if order is None else order
    w = Window.partitionBy(*by).orderBy(*order)
    nxt = F.lead("score" if price_score is None else "price_score").over(w)
    return df.withColumn("position", F.row_number().over(w).cast("int")).withColumn("next_score", nxt)


def price_ranked(ranked: DataFrame, slots: Column | int | None = None,
                 reserve: float = RESERVE_PRICE, epsilon: float = EPSILON) -> DataFrame:
    """GSP price per click on ranked rows (position and next_score present).

    price = min(bid, next score / own ctr + epsilon); the last priced ad pays
    min(bid, reserve). With ``slots``, rows beyond the slot count are cut and the
    last kept ad pays the reserve even when losers rank below it. The reserve is
    not a floor.
    """
    nxt = F.col("next_score")
    if slots is not None:
        k = F.lit(slots) if isinstance(slots, int) else slots
        nxt = F.when(F.col("position") < k, nxt)
    priced = ranked.withColumn(
        "price", F.least(F.col("bid"), F.coalesce(nxt / F.col("predicted_ctr") + F.lit(epsilon), F.lit(reserve))))
    if slots is not None:
        priced = priced.filter(F.col("position") <= k)
    return priced


def gsp_prices(candidates: DataFrame) -> DataFrame:
    """Prices of every ranked candidate without a slot limit."""
    return price_ranked(rank_ads(candidates))


def clear_auctions(candidates: DataFrame, slots: Column | int = 3) -> DataFrame:
    """Rank, cut to ``slots``, then price among the kept ads."""
    return price_ranked(rank_ads(candidates), slots=slots)


def budget_eligibility(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Drop candidates whose campaign budget is <= 0; campaigns without a budget
    row are unlimited (budget null). Budgets are floored at 0."""
    b = budgets.select("campaign_id", "budget")
    joined = candidates.join(b, "campaign_id", "left")
    return (joined.filter(F.col("budget").isNull() | (F.col("budget") > 0))
            .withColumn("budget", F.when(F.col("budget").isNotNull(), F.greatest(F.col("budget"), F.lit(0.0)))))


def _value_per_click(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "value_per_click")


def campaign_summary(wins: DataFrame, campaigns: DataFrame, clicks_col: str = "predicted_ctr",
                     include_welfare: bool = True) -> DataFrame:
    """Per campaign: spend, impressions, expected clicks, click value and return.

    Wins are aggregated per campaign first (map-side combine absorbs a hot
    campaign), and only then joined to the campaign table, one row per campaign.
    """
    agg = wins.groupBy("campaign_id").agg(
        F.sum("price").alias("spend"),
        F.count(F.lit(1)).alias("impressions"),
        F.sum(clicks_col).cast("double").alias("expected_clicks"))
    vpc = F.coalesce(F.col("value_per_click"), F.lit(DEFAULT_VALUE_PER_CLICK))
    out = (agg.join(_value_per_click(campaigns), "campaign_id", "left")
           .withColumn("revenue", F.col("expected_clicks") * vpc))
    cols = [F.col("campaign_id"), F.col("spend"), F.col("impressions"), F.col("expected_clicks"), F.col("revenue")]
    if include_welfare:
        cols.append(F.col("revenue").alias("social_welfare"))
    cols += [
        (F.col("spend") / F.greatest(F.col("expected_clicks"), F.lit(1.0))).alias("avg_cpc"),
        ((F.col("revenue") - F.col("spend")) / F.greatest(F.col("spend"), F.lit(1e-9))).alias("advertiser_roi"),
    ]
    return out.select(*cols)


def platform_metrics(summary: DataFrame) -> DataFrame:
    """One row of platform totals; every value is 0 when there were no winners."""
    t = summary.agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("expected_clicks"), F.lit(0.0)).alias("total_clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("total_impressions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("social_welfare"))
    return t.select(
        "total_revenue", "total_clicks", "total_impressions",
        (F.col("total_revenue") / F.greatest(F.col("total_clicks"), F.lit(1.0))).alias("avg_cpc"),
        "social_welfare",
        ((F.col("social_welfare") - F.col("total_revenue"))
         / F.greatest(F.col("total_revenue"), F.lit(1e-9))).alias("advertiser_roi"),
        F.when(F.col("total_impressions") > 0, F.col("total_clicks") / F.col("total_impressions"))
        .otherwise(F.lit(0.0)).alias("avg_ctr"))


RANKING_POLICIES = ["quality", "bid", "ctr", "random"]


def policy_order(policy: Column, seed: int = 42) -> list[Column]:
    """Sort keys that rank one request under each policy (ascending):
    quality = bid*ctr desc, lower bid, cand_seq; bid = bid desc, cand_seq;
    ctr = ctr desc, cand_seq; random = md5('seed:request:cand') asc."""
    s = F.col("bid") * F.col("predicted_ctr")
    k1 = (F.when(policy == "quality", -s).when(policy == "bid", -F.col("bid"))
          .when(policy == "ctr", -F.col("predicted_ctr")))
    rnd = F.when(policy == "random", F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("request_id").cast("string"),
                                                       F.col("cand_seq").cast("string"))))
    k2 = F.when(policy == "quality", F.col("bid"))
    return [k1.asc(), rnd.asc(), k2.asc(), F.col("cand_seq").asc()]


def clear_under_policies(candidates: DataFrame, policies: list[str] = RANKING_POLICIES, slots: int = 3,
                         seed: int = 42) -> DataFrame:
    """Winners of every request under each ranking policy; every policy prices
    on bid * ctr. The log should be partitioned by request, as ``load_candidates``
    leaves it: the (request, policy) window reuses that partitioning, so the
    fan-out never multiplies shuffle volume."""
    fanned = eligible(candidates).withColumn("policy", F.explode(F.array(*[F.lit(p) for p in policies])))
    ranked = rank_ads(fanned, order=policy_order(F.col("policy"), seed), by=("request_id", "policy"))
    return price_ranked(ranked, slots=slots)


def clear_weighted(candidates: DataFrame, weights: list[float], slots: int = 3) -> DataFrame:
    """Winners when ranking and pricing on bid^(1-w) * ctr^w, for each weight w.
    The log should be partitioned by request, as for ``clear_under_policies``."""
    fanned = eligible(candidates).withColumn("weight", F.explode(F.array(*[F.lit(float(w)) for w in weights])))
    s = F.pow(F.col("bid"), F.lit(1.0) - F.col("weight")) * F.pow(F.col("predicted_ctr"), F.col("weight"))
    ranked = rank_ads(fanned, score=s, by=("request_id", "weight"))
    return price_ranked(ranked, slots=slots)
