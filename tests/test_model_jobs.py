"""Model and report jobs without a SQL statement, against plain versions or held-out accuracy."""

import math
import os

import duckdb
import numpy as np
import pytest

from sponsorlab.operators.metrics import auc
from sponsorlab.operators.ordered import number_texts
from sponsorlab.plans import evaluation, features, profiling


def impressions(root):
    return duckdb.sql(f"""SELECT DISTINCT * REPLACE (coalesce(price_distance, 0) AS price_distance),
        CASE WHEN hour(ts) < 5 THEN 4 WHEN hour(ts) < 11 THEN 0 WHEN hour(ts) < 15 THEN 1 WHEN hour(ts) < 20 THEN 2 ELSE 3 END
            AS time_of_day, isodow(ts) - 1 AS day_of_week, CAST(isodow(ts) > 5 AS INT) AS is_weekend
        FROM '{os.path.join(root, "impressions.parquet")}' ORDER BY impression_id""").df()


def expected_error(p, y):
    bins = [sum(i * (1 / 10) <= x for i in range(1, 10)) for x in p]
    total = 0.0
    for b in set(bins):
        inside = [i for i, other in enumerate(bins) if other == b]
        total += abs(sum(y[i] - p[i] for i in inside))
    return total / len(p)


def test_calibration_report_matches_plain_newton_steps(spark, small_root):
    log = impressions(small_root)
    logit = lambda p: np.log(np.clip(p, 1e-7, 1 - 1e-7) / (1 - np.clip(p, 1e-7, 1 - 1e-7)))
    val, test = log[log.split == "val"], log[log.split == "test"]
    x = np.column_stack([logit(val.y_prob), np.ones(len(val))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - val.click))
    row = evaluation.calibration_report(spark, small_root).first()
    assert (row["a"], row["b"]) == pytest.approx(tuple(w), rel=1e-6)
    before = expected_error(test.y_prob.tolist(), test.click.tolist())
    after = expected_error((1 / (1 + np.exp(-(w[0] * logit(test.y_prob) + w[1])))).tolist(), test.click.tolist())
    assert (row["ece_before"], row["ece_after"]) == pytest.approx((before, after), rel=1e-6)
    assert row["gain_pct"] == pytest.approx(100 * (before - after) / before)


def test_interactions_keep_their_reviews_and_are_scaled(spark, small_root):
    rows = features.transform_interactions(spark, small_root).toPandas()
    reviews = duckdb.sql(f"""SELECT DISTINCT review_id, user_id, business_id FROM '{small_root}/reviews.parquet'
        WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL""").df()
    key = ["review_id", "user_id", "business_id"]
    assert rows[key].sort_values("review_id").values.tolist() == reviews.sort_values("review_id").values.tolist()
    assert len(rows.columns) == 3 + 1 + 13 and not rows.drop(columns=key).isna().any().any()
    for c in ["rating_vs_city_avg", "avg_rating_given", "user_log_review_count"]:
        assert abs(rows[c].mean()) < 1e-6 and rows[c].std(ddof=0) == pytest.approx(1)


def test_profile_holds_every_section(spark, small_root):
    rows = profiling.eda_profile(spark, small_root).collect()
    assert {r["section"] for r in rows} == {"top_categories", "category_coverage", "numeric_histograms", "price_distribution",
                                            "city_distribution", "correlation_matrix", "reviews", "users"}
    found = {(r["item"], r["measure"]): r["value"] for r in rows if r["section"] == "top_categories"}
    top = {r["category"]: r["businesses"] for r in profiling.top_categories(spark, small_root).collect()}
    assert {item: value for (item, measure), value in found.items() if measure == "businesses"} == top
    assert all(math.isfinite(r["value"]) for r in rows)


def test_texts_are_numbered_across_ranges(spark):
    texts = [f"{n * 37 % 101}é" for n in range(300)] + [None, "", "Z", "a"]
    rows = number_texts(spark.createDataFrame([(t,) for t in texts], "t string").repartition(5), "t", "n").collect()
    ordered = sorted(set(texts) - {None}, key=str.encode)
    assert {r["t"]: r["n"] for r in rows} == {t: n for n, t in enumerate(ordered)}
