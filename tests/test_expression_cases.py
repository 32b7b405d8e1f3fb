"""Text, time and metric expressions on small built rows, including odd ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions import timeparts as TP
from sponsorlab.operators import metrics as M


def test_city_aliases_and_blanks(spark):
    rows = [("St. Louis",), ("  St. Louis\t",), ("St. Petersburg",), ("Phx",), ("",), (None,), ("phoenix",)]
    got = [r[0] for r in spark.createDataFrame(rows, "city string").select(TX.normalize_city("city")).collect()]
    assert got == ["Saint Louis", "Saint Louis", "Saint Petersburg", "Phoenix", "Unknown", "Unknown", "phoenix"]


def test_primary_cuisine_ties(spark):
    rows = [("Restaurants, Sushi Bars, Japanese",), (" RESTAURANTS , Thai, Thai",), ("Restaurants",), (None,),
            ("abc, ABD, Restaurants",), ("Bar, bar",)]
    df = spark.createDataFrame(rows, "categories string")
    got = [r[0] for r in df.select(TX.primary_cuisine(TX.category_tokens("categories"))).collect()]
    assert got == ["Sushi Bars", "Thai", "Other", "Other", "ABD", "Bar"]


def test_price_parsing(spark):
    vals = ["2", " 3 ", "'2'", "u'2'", "None", "", "2.0", '"4"', None, "1.9"]
    rows = [({"RestaurantsPriceRange2": v} if v is not None else {},) for v in vals] + [(None,)]
    df = spark.createDataFrame(rows, "attributes map<string,string>")
    got = [r[0] for r in df.select(TX.parse_price("attributes")).collect()]
    assert got == [2.0, 3.0, 2.0, None, None, None, 2.0, 4.0, None, 1.0, None]


def test_time_buckets(spark):
    hours = [5, 10, 11, 14, 15, 19, 20, 23, 0, 4]
    rows = [(dt.datetime(2024, 1, 6, h),) for h in hours]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [(r[0], r[1], r[2]) for r in df.select(TP.time_of_day("ts"), TP.day_of_week("ts"), TP.is_weekend("ts")).collect()]
    assert [g[0] for g in got] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert all(g[1] == 5 and g[2] == 1 for g in got)


def test_equal_width_bins_use_double_edges(spark):
    df = spark.createDataFrame([(0.3,), (0.6,), (0.7,), (1.0,), (0.0,)], "p double")
    assert [r[0] for r in df.select(M.equal_width_bin("p")).collect()] == [2, 5, 6, 9, 0]


def test_ece_of_calibrated_scores_is_zero(spark):
    rows = [(0.1, 1 if i < 10 else 0) for i in range(100)] + [(0.9, 1 if i < 90 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "score double, click int")
    assert M.ece(df).collect()[0]["ece"] < 1e-9


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    import random
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, click int")
    got = M.auc(df).collect()[0]["auc"]
    assert math.isclose(got, _brute_auc(rows), rel_tol=1e-12)
    one_class = spark.createDataFrame([(0.2, 1), (0.4, 1)], "score double, click int")
    assert M.auc(one_class).collect()[0]["auc"] is None


def test_grouped_auc_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    rows = [(g, round(rng.random(), 1), rng.randint(0, 1)) for g in ("a", "b", "c") for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, score double, click int")
    got = {r["g"]: r["auc"] for r in M.auc(df, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert math.isclose(got[g], want, rel_tol=1e-12)


def test_ndcg_perfect_and_zero(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.1, 0), (3, 0.8, 1), (4, 0.2, 0)],
                               "impression_id long, score double, click int")
    assert abs(M.ndcg_at_k(df).collect()[0]["ndcg"] - 1.0) < 1e-12
    zero = df.withColumn("click", F.lit(0))
    assert M.ndcg_at_k(zero).collect()[0]["ndcg"] == 0.0
