"""Known-answer and property checks of auction clearing on small built inputs."""

import random

import pytest
from pyspark.sql import functions as F

from sponsorlab.operators import auction as A
from sponsorlab.operators import ledger
from sponsorlab.operators.ledger import clear_budgeted
from sponsorlab.plans import advertisers, market
from sponsorlab.sources.tables import load_candidates

CAND_SCHEMA = "request_id long, cand_seq int, business_id string, campaign_id string, bid double, predicted_ctr double"


def _restaurants(spark):
    # Expected values per impression: noodles 0.48, grill 0.36, bakery 0.30, sushi 0.12.
    rows = [(7, 1, "bakery", "c1", 1.2, 0.25), (7, 2, "noodles", "c2", 6.0, 0.08), (7, 3, "grill", "c3", 0.9, 0.40),
            (7, 4, "sushi", "c4", 2.4, 0.05)]
    return spark.createDataFrame(rows, CAND_SCHEMA)


def test_every_ad_pays_just_enough_to_keep_its_place(spark):
    out = A.gsp_prices(_restaurants(spark)).orderBy("position").collect()
    assert [r["business_id"] for r in out] == ["noodles", "grill", "bakery", "sushi"]
    assert [r["price"] for r in out] == pytest.approx([4.51, 0.76, 0.49, 0.10])


def test_last_of_three_slots_pays_the_reserve(spark):
    out = A.clear_auctions(_restaurants(spark), 3).orderBy("position").collect()
    assert [(r["business_id"], round(r["price"], 6)) for r in out] == [("noodles", 4.51), ("grill", 0.76), ("bakery", 0.10)]


def test_non_positive_and_missing_ctr_dropped(spark):
    rows = [(1, 1, "a", "c", 1.0, 0.0), (1, 2, "b", "c", 1.0, -0.05), (1, 3, "d", "c", 1.0, float("nan")),
            (1, 4, "e", "c", 1.0, None), (1, 5, "f", "c", 1.0, 0.1)]
    ranked = A.rank_ads(spark.createDataFrame(rows, CAND_SCHEMA)).collect()
    assert [r["business_id"] for r in ranked] == ["f"]


def test_equal_expected_values_go_to_the_lower_bid(spark):
    rows = [(3, 1, "deli", "c1", 8.0, 0.125), (3, 2, "cafe", "c2", 4.0, 0.25), (3, 3, "ramen", "c3", 4.0, 0.25)]
    out = A.gsp_prices(spark.createDataFrame(rows, CAND_SCHEMA)).orderBy("position").collect()
    assert [r["business_id"] for r in out] == ["cafe", "ramen", "deli"]
    assert [r["price"] for r in out] == pytest.approx([4.0, 4.0, 0.10])


def test_empty_input_platform_metrics_are_zero(spark):
    empty = spark.createDataFrame([], "campaign_id string, spend double, impressions long, expected_clicks double, "
                                      "revenue double, social_welfare double, avg_cpc double, advertiser_roi double")
    row = A.platform_metrics(empty).collect()[0]
    assert row["total_revenue"] == 0 and row["total_clicks"] == 0 and row["total_impressions"] == 0
    assert row["avg_ctr"] == 0


def test_price_never_exceeds_bid_and_order_independent(spark):
    # Made-up random auction log for the test.
    rng = random.Random(7)
    rows = []
    for req in range(300):
        for seq in range(1, rng.randint(1, 9) + 1):
            rows.append((req, seq, f"b{seq}", f"c{rng.randint(1, 20)}", rng.uniform(0.5, 10), rng.uniform(0.01, 0.5)))
    df = spark.createDataFrame(rows, CAND_SCHEMA)
    a = A.clear_auctions(df, 3).select("request_id", "cand_seq", "price")
    assert a.filter(F.col("price") > F.col("request_id") * 0 + 1e9).count() == 0
    joined = A.clear_auctions(df, 3).filter(F.col("price") > F.col("bid") + 1e-12).count()
    assert joined == 0
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), CAND_SCHEMA).repartition(7)
    b = A.clear_auctions(shuffled, 3).select("request_id", "cand_seq", "price")
    assert sorted(a.collect()) == sorted(b.collect())


def _serial_ledger(rows, budgets):
    """Request-by-request replay: exhausted campaigns leave later auctions."""
    balance = dict(budgets)
    charged = {}
    by_req = {}
    for r in rows:
        by_req.setdefault(r[0], []).append(r)
    for req in sorted(by_req):
        live = [r for r in by_req[req] if r[5] is not None and r[5] > 0
                and not (r[3] in balance and balance[r[3]] <= 0)]
        live.sort(key=lambda r: (-(r[4] * r[5]), r[4], r[1]))
        kept = live[: r_slots(by_req[req])]
        for i, r in enumerate(kept):
            nxt = kept[i + 1][4] * kept[i + 1][5] if i + 1 < len(kept) else None
            price = min(r[4], nxt / r[5] + 0.01) if nxt is not None else min(r[4], 0.10)
            c = r[3]
            if c not in balance:
                charged[(req, r[1])] = True
            elif balance[c] >= price:
                balance[c] = balance[c] - price
                charged[(req, r[1])] = True
            else:
                charged[(req, r[1])] = False
    return charged


def r_slots(rows):
    return rows[0][6]


@pytest.mark.parametrize("wins_per_task", [1_000_000, 15])
def test_budgeted_ledger_matches_serial_replay(spark, wins_per_task):
    # Made-up random auction log and budgets for the test.
    rng = random.Random(11)
    rows = []
    for req in range(150):
        slots = rng.randint(1, 3)
        for seq in range(1, rng.randint(1, 6) + 1):
            bid = rng.choice([0.25, 0.5, 1.0, rng.uniform(0.2, 3)])
            rows.append((req, seq, f"b{seq}", f"c{rng.randint(1, 6)}", bid, rng.choice([0.05, 0.1, 0.2, 0.3]), slots))
    budgets = {"c1": 1.0, "c2": 0.0, "c3": 2.5, "c4": 0.75}
    df = spark.createDataFrame(rows, CAND_SCHEMA + ", n_slots int")
    bdf = spark.createDataFrame(list(budgets.items()), "campaign_id string, budget double")
    got = {(r["request_id"], r["cand_seq"]): r["charged"] for r in
           clear_budgeted(df, bdf, wins_per_task=wins_per_task).collect()}
    want = _serial_ledger(rows, budgets)
    assert got == want


def test_many_campaigns_that_spend_their_budget_exactly(spark):
    # Every winner pays its bid of 1/16; after two wins the next of its group takes over.
    rows = [(20 * turn + group, seq, f"b{seq}", f"c{group}-{seq}", 0.0625, 0.1 * seq, 1)
            for turn in range(8) for group in range(20) for seq in (1, 2, 3)]
    budgets = {r[3]: 0.125 for r in rows}
    df = spark.createDataFrame(rows, CAND_SCHEMA + ", n_slots int")
    bdf = spark.createDataFrame(list(budgets.items()), "campaign_id string, budget double")
    ledger = clear_budgeted(df, bdf).collect()
    assert {(r["request_id"], r["cand_seq"]): r["charged"] for r in ledger} == _serial_ledger(rows, budgets)
    assert sum(r["balance_after"] == 0 for r in ledger) == len(budgets) == 60


def test_running_sums_charge_like_a_scan(spark):
    # Made-up wins of one busy and one quiet campaign; prices are exact binary fractions.
    rng = random.Random(23)
    wins = [(c, n, 1, 1, rng.choice([1, 2, 5, 9, 30, 64]) / 64, budget)
            for c, size, budget in [("busy", 3_000, 200.0), ("quiet", 40, 3.0)] for n in range(size)]
    df = spark.createDataFrame(wins, "campaign_id string, request_id long, position int, cand_seq int, price double, budget double")
    charge = lambda most: sorted(map(tuple, ledger.charge_wins(df, most).select(
        "campaign_id", "request_id", "charged", "balance_after").collect()))
    assert charge(50) == charge(10_000)


def test_candidates_without_ids_fail(spark, tmp_path):
    from sponsorlab.sources.tables import load_candidates
    rows = [(1, 1, None, "c1", 1.0, 0.1), (1, 2, "b", "c2", 1.0, 0.2)]
    spark.createDataFrame(rows, CAND_SCHEMA).write.parquet(str(tmp_path / "auction_candidates.parquet"))
    with pytest.raises(Exception, match="without business_id"):
        load_candidates(spark, str(tmp_path)).collect()


def test_ranking_independent_of_file_layout(spark, small_root):
    import os
    import tempfile
    from sponsorlab.plans import auctions as AP
    from sponsorlab.sources.tables import read_table
    shuffled = tempfile.mkdtemp(prefix="shuffled-")
    read_table(spark, small_root, "auction_candidates").repartition(7, F.rand(3)) \
        .write.parquet(os.path.join(shuffled, "auction_candidates.parquet"))
    for job in (AP.rank_ads, AP.gsp_prices, AP.clear_auctions):
        assert sorted(job(spark, small_root).collect()) == sorted(job(spark, shuffled).collect())


def test_a_long_log_is_cut_into_more_tasks_and_shuffled_once(spark, mid_root, monkeypatch):
    from sponsorlab.operators.auction import clear_weighted
    from sponsorlab.sources import tables

    monkeypatch.setattr(tables, "CANDIDATES_PER_TASK", 1000)
    log = tables.load_candidates(spark, mid_root)
    rows = tables.read_table(spark, mid_root, "auction_candidates").count()
    assert log.rdd.getNumPartitions() == rows // 1000
    plan = clear_weighted(log, [0.0, 1.0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(request_id") == 1


def test_landscape_clears_the_logged_bids_once(spark, small_root, monkeypatch):
    ranked, rank_ads = [], A.rank_ads
    monkeypatch.setattr(A, "rank_ads", lambda rows, **options: (ranked.append(rows), rank_ads(rows, **options))[1])
    advertisers.campaign_bid_landscape(spark, small_root)
    rows = {r["factor"]: r["count"] for r in ranked[0].groupBy("factor").count().collect()}
    assert set(rows) == set(advertisers.BID_FACTORS) and rows[0.7] == rows[1.3] > rows[1.0]
    assert rows[1.0] == A.eligible(load_candidates(spark, small_root)).count()


@pytest.mark.parametrize("job", [market.daily_lift])
def test_requests_are_never_broadcast(spark, small_root, job):
    plan = job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [request_id" in plan and "BroadcastHashJoin [request_id" not in plan


def test_a_very_long_log_is_cut_in_two_steps(spark, mid_root, monkeypatch):
    from sponsorlab.sources import tables

    whole = sorted(tables.load_candidates(spark, mid_root).collect(), key=str)
    monkeypatch.setattr(tables, "CANDIDATES_PER_TASK", 1000)
    monkeypatch.setattr(tables, "UNGATHERED_PARTITIONS", 10)
    log = tables.load_candidates(spark, mid_root)
    plan = log._jdf.queryExecution().executedPlan().toString()
    # Only the first step reads the file.
    assert "hashpartitioning(request_id" in plan.split("FileScan")[0].rsplit("Exchange", 1)[1] and ", 10)" in plan.rsplit("Exchange", 1)[1]
    assert log.rdd.getNumPartitions() > 10 and sorted(log.collect(), key=str) == whole
