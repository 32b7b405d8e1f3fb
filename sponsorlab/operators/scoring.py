"""Factorization-machine scoring from a weight table.

The weight table has one row per (field, token): a linear weight w and, for
sparse fields, an embedding v. Dense fields and the bias have no token. Each
sparse field is looked up with a broadcast join (the table's size is checked
first), and the pairwise term uses the linear-time identity
0.5 * sum_d((sum_f v_fd)^2 - sum_f v_fd^2), written with array higher-order
functions so scoring stays inside generated code with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions import timeparts as TP
from sponsorlab.functions.numeric import sigmoid

BIAS = "__bias__"
DENSE_FIELDS = ["ad_position", "bid_amount", "price_distance"]
SPARSE_FIELDS = ["restaurant_city", "restaurant_cuisine", "campaign_city", "campaign_cuisine",
                 "time_of_day", "day_of_week"]
BROADCAST_LIMIT_ROWS = 1_000_000


def small_table(df: DataFrame, limit_rows: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven small; otherwise leave the
    join strategy to the optimizer."""
    n = df.limit(limit_rows + 1).count()
    return F.broadcast(df) if n <= limit_rows else df


def impression_tokens(impressions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Sparse tokens of each impression: restaurant city and cuisine from its
    business ('Unknown' / 'Other' when absent), campaign fields as logged,
    and calendar codes as text."""
    biz = businesses.select("business_id", TX.normalize_city("city").alias("restaurant_city"),
                            TX.primary_cuisine(TX.category_tokens("categories")).alias("restaurant_cuisine"))
    j = impressions.join(biz, "business_id", "left")
    return (j.withColumn("restaurant_city", F.coalesce("restaurant_city", F.lit(TX.UNKNOWN_CITY)))
             .withColumn("restaurant_cuisine", F.coalesce("restaurant_cuisine", F.lit(TX.OTHER_CUISINE)))
             .withColumn("time_of_day", TP.time_of_day("ts").cast("string"))
             .withColumn("day_of_week", TP.day_of_week("ts").cast("string")))


def _dense_row(weights: DataFrame) -> DataFrame:
    aggs = [F.max(F.when((F.col("field") == f) & F.col("token").isNull(), F.col("w"))).alias(f"__w_{f}")
            for f in [BIAS] + DENSE_FIELDS]
    aggs.append(F.max(F.size("v")).alias("__dim"))
    return weights.agg(*aggs)


def fm_terms(df: DataFrame, weights: DataFrame, dense: dict[str, Column] | None = None) -> DataFrame:
    """Add __linear and __pairwise (the two parts of the logit) to rows holding
    sparse token columns. ``dense`` overrides the dense inputs (default: the
    columns of the same name, null as 0)."""
    w = small_table(weights)
    out = df.crossJoin(F.broadcast(_dense_row(weights)))
    for f in SPARSE_FIELDS:
        lut = w.filter(F.col("field") == f).select(F.col("token").alias(f"__t_{f}"), F.col("w").alias(f"__sw_{f}"),
                                                   F.col("v").alias(f"__sv_{f}"))
        out = out.join(lut, out[f] == lut[f"__t_{f}"], "left").drop(f"__t_{f}")
    dense = dense or {}
    linear = F.coalesce(F.col(f"__w_{BIAS}"), F.lit(0.0))
    for f in DENSE_FIELDS:
        x = dense.get(f, F.coalesce(F.col(f).cast("double"), F.lit(0.0)))
        linear = linear + F.coalesce(F.col(f"__w_{f}"), F.lit(0.0)) * x
    for f in SPARSE_FIELDS:
        linear = linear + F.coalesce(F.col(f"__sw_{f}"), F.lit(0.0))
    vs = F.filter(F.array(*[F.col(f"__sv_{f}") for f in SPARSE_FIELDS]), lambda v: v.isNotNull())
    zeros = F.array_repeat(F.lit(0.0), F.coalesce(F.col("__dim"), F.lit(0)))
    sum_v = F.aggregate(vs, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
    sum_sq = F.aggregate(vs, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b * b))
    pairwise = F.lit(0.5) * F.aggregate(F.zip_with(sum_v, sum_sq, lambda s, q: s * s - q), F.lit(0.0),
                                        lambda a, x: a + x)
    tmp = [c for c in out.columns if c.startswith("__w_") or c.startswith("__sw_") or c.startswith("__sv_")]
    return out.withColumn("__linear", linear).withColumn("__pairwise", pairwise).drop("__dim", *tmp)


def fm_logit(df: DataFrame, weights: DataFrame, dense: dict[str, Column] | None = None,
             pairwise: bool = True) -> DataFrame:
    """Add logit and score = sigmoid(logit)."""
    t = fm_terms(df, weights, dense)
    logit = F.col("__linear") + (F.col("__pairwise") if pairwise else F.lit(0.0))
    return t.withColumn("logit", logit).withColumn("score", sigmoid("logit")).drop("__linear", "__pairwise")
