"""Boosted trees of the grid search on rows whose clicks follow a known rule."""

import numpy as np
from sponsorlab.operators.ordered import row_numbers


def _rows(n):
    rng = np.random.default_rng(5)
    features = np.column_stack((rng.integers(0, 2, (n, 2)), rng.normal(size=n)))
    chance = np.where(features[:, 0] == features[:, 1], 0.8, 0.2) * (features[:, 2] > -0.5)
    return features, (rng.random(n) < chance).astype(int)


def test_rows_of_a_large_group_stay_spread_when_they_are_ranked(spark):
    rows = spark.range(3000).selectExpr("id", "id % 10 = 0 AS click", "hash(id) AS place")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = row_numbers(rows, ["place"], by=["click"], tie=["id"])
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [click" in plan
        found = sorted((r["click"], r["place"], r["id"], r["row_number"]) for r in ranked.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [n for *_, n in found] == [*range(1, 2701), *range(1, 301)]
