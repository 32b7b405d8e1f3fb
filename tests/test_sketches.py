"""Sketch-based jobs against exact answers on the same tables."""

import bisect
import math

from pyspark.sql import functions as F

from sponsorlab.plans import profiling as PR
from sponsorlab.sources.tables import read_distinct


def test_reach_within_allowed_error(spark, mid_root):
    got = PR.approx_campaign_reach(spark, mid_root)
    imp = read_distinct(spark, mid_root, "impressions").filter(F.col("user_id").isNotNull())
    exact = imp.groupBy("campaign_id", F.to_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = got.join(exact, ["campaign_id", "day"]).collect()
    assert len(j) == got.count() == exact.count()
    errs = [abs(r["reach"] - r["exact"]) / r["exact"] for r in j]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)
    assert all(r["reach"] == 1 for r in j if r["exact"] == 1)
    assert all(r["impressions"] == r["n"] for r in j)


def test_price_quantiles_are_prices_near_target_rank(spark, mid_root):
    got = {r["campaign_id"]: r for r in PR.approx_price_quantiles(spark, mid_root).collect()}
    notices = read_distinct(spark, mid_root, "win_notices")
    prices = {}
    for r in notices.select("campaign_id", "price").collect():
        prices.setdefault(r["campaign_id"], []).append(r["price"])
    assert set(got) == set(prices)
    for c, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[c]["wins"] == n
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            v = got[c][col]
            lo, hi = bisect.bisect_left(ps, v), bisect.bisect_right(ps, v)
            assert hi > lo
            # With fewer rows than the summary's accuracy the answer is the exact
            # order statistic: the smallest price whose rank reaches q * n.
            assert v == ps[max(0, math.ceil(q * n) - 1)]


def test_small_groups_have_small_sketches(spark, mid_root):
    plan = PR.approx_campaign_reach(spark, mid_root)._jdf.queryExecution().toString()
    # A sketch that grows with its users, not one of fixed size for every campaign and day.
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
