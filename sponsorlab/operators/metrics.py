"""Evaluation metrics as grouped aggregates.

Every metric takes optional grouping columns, so per-segment reports reuse the
global operator in the same pass. The exact AUC groups rows by score first, so
ties count one half and repeated scores cost nothing, then ranks distinct
scores with the distributed prefix sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.operators.ordered import exact_quantiles, prefix_sums, row_numbers
from sponsorlab.session import checkpointed

LOG_LOSS_CLIP = 1e-7


def score_counts(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("__pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("__neg"))


def auc(df: DataFrame, label: str = "click", score: str = "score", by: list[str] | None = None,
        name: str = "auc") -> DataFrame:
    """Exact ROC AUC per group; null with a single class."""
    by = list(by or [])
    counts = score_counts(df, label, score, by)
    cum = prefix_sums(counts, [score], ["__neg"], by)
    term = F.col("__pos") * ((F.col("cum___neg") - F.col("__neg")) + F.col("__neg") / F.lit(2.0))
    agg = cum.groupBy(*by).agg(F.sum(term).alias("__auc_u"), F.sum("__pos").alias("__auc_p"), F.sum("__neg").alias("__auc_n"))
    value = F.when((F.col("__auc_p") > 0) & (F.col("__auc_n") > 0),
                   F.col("__auc_u") / (F.col("__auc_p").cast("double") * F.col("__auc_n").cast("double")))
    return agg.select(*by, value.alias(name))


def roc_curve(df: DataFrame, label: str = "click", score: str = "score") -> DataFrame:
    """TPR and FPR at every distinct threshold t (rows with score >= t)."""
    counts = score_counts(df, label, score).withColumn("__desc", -F.col(score))
    cum = prefix_sums(counts, ["__desc"], ["__pos", "__neg"])
    totals = counts.agg(F.sum("__pos").alias("P"), F.sum("__neg").alias("N"))
    j = cum.crossJoin(F.broadcast(totals))
    return j.select(F.col(score).alias("threshold"),
                    F.when(F.col("N") > 0, F.col("cum___neg") / F.col("N")).alias("fpr"),
                    F.when(F.col("P") > 0, F.col("cum___pos") / F.col("P")).alias("tpr"))


def log_loss(df: DataFrame, label: str = "click", score: str = "score", by: list[str] | None = None,
             eps: float = LOG_LOSS_CLIP, name: str = "log_loss") -> DataFrame:
    by = list(by or [])
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*by).agg(F.avg(term).alias(name))


def equal_width_bin(score: str, n_bins: int = 10):
    """Bin = number of interior edges i * (1 / n), computed in doubles, that are <= p."""
    step = 1.0 / n_bins
    edges = F.array(*[F.lit(i * step) for i in range(1, n_bins)])
    p = F.col(score)
    return F.size(F.filter(edges, lambda e: e <= p)).cast("int")


def reliability(df: DataFrame, label: str = "click", score: str = "score", by: list[str] | None = None,
                n_bins: int = 10) -> DataFrame:
    """Per group and bin 0..n-1 (empty bins kept): count, mean score, mean label, and the group's ECE."""
    by = list(by or [])
    spark = df.sparkSession
    binned = df.withColumn("bin", equal_width_bin(score, n_bins))
    stats = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"), F.avg(score).alias("mean_score"),
                                           F.avg(F.col(label).cast("double")).alias("mean_label"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    groups = df.select(*by).distinct() if by else None
    grid = groups.crossJoin(F.broadcast(bins)) if by else bins
    full = grid.join(stats, by + ["bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    n = F.sum("count").over(w)
    contrib = F.when(F.col("count") > 0, F.col("count") / n * F.abs(F.col("mean_label") - F.col("mean_score"))) \
        .otherwise(F.lit(0.0))
    return full.withColumn("ece", F.sum(contrib).over(w))


def ece(df: DataFrame, label: str = "click", score: str = "score", by: list[str] | None = None,
        n_bins: int = 10, name: str = "ece") -> DataFrame:
    """Expected calibration error per group (non-empty bins only carry weight)."""
    by = list(by or [])
    binned = df.withColumn("__bin", equal_width_bin(score, n_bins))
    stats = binned.groupBy(*by, "__bin").agg(F.count(F.lit(1)).alias("__c"), F.avg(score).alias("__ms"),
                                             F.avg(F.col(label).cast("double")).alias("__ml"))
    tot = stats.groupBy(*by).agg(F.sum(F.col("__c") * F.abs(F.col("__ml") - F.col("__ms"))).alias("__s"),
                                 F.sum("__c").alias("__auc_n"))
    return tot.select(*by, (F.col("__s") / F.col("__auc_n")).alias(name))


def _ideal_dcg(clicks_col: str, k: int):
    """Ideal DCG with 0/1 gains: the first min(k, clicks) ranks all gain 1."""
    terms = F.array(*[F.lit(1.0 / math.log2(r + 1)) for r in range(1, k + 1)])
    m = F.least(F.col(clicks_col), F.lit(k)).cast("int")
    return F.aggregate(F.slice(terms, 1, F.greatest(m, F.lit(1))), F.lit(0.0), lambda a, x: a + x) \
        * F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def grouped_ndcg(df: DataFrame, group: str | list[str], label: str = "click", score: str = "score",
                 tie: str = "impression_id", k: int = 10, min_rows: int = 2) -> DataFrame:
    """NDCG@k per group with at least ``min_rows`` rows (linear gain), 0 when no clicks.

    The top-k rank filter lets Spark keep only k rows per group on each map
    task before the shuffle, so a group holding a third of all rows costs no
    more than k rows per task.
    """
    by = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(tie).asc())
    top = df.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k)
    dcg = top.groupBy(*by).agg(F.sum(F.col(label).cast("double") / F.log2(F.col("__r") + 1)).alias("__dcg"))
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(label)).alias("__clicks"))
    j = sizes.filter(F.col("rows") >= min_rows).join(dcg, by, "left")
    idcg = _ideal_dcg("__clicks", k)
    return j.select(*by, F.col("rows").cast("bigint"),
                    F.when(idcg > 0, F.col("__dcg") / idcg).otherwise(F.lit(0.0)).alias("ndcg"))


def ndcg_at_k(df: DataFrame, label: str = "click", score: str = "score", tie: str = "impression_id",
              k: int = 10) -> DataFrame:
    """NDCG@k over all rows: a top-k sort for the DCG, a count for the ideal."""
    top = df.select(label, score, tie).orderBy(F.col(score).desc(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(tie).asc())
    dcg = top.withColumn("__r", F.row_number().over(w)).agg(
        F.coalesce(F.sum(F.col(label).cast("double") / F.log2(F.col("__r") + 1)), F.lit(0.0)).alias("__dcg"))
    clicks = df.agg(F.coalesce(F.sum(label), F.lit(0)).alias("__clicks"))
    idcg = _ideal_dcg("__clicks", k)
    return dcg.crossJoin(clicks).select(F.when(idcg > 0, F.col("__dcg") / idcg).otherwise(F.lit(0.0)).alias("ndcg"))


def rank_quantile(df: DataFrame, order: list[str], q: int, name: str) -> DataFrame:
    """Rank-based quantile bucket max(1, ceil((r - 1) * q / (n - 1))), 1 when n = 1."""
    ranked = row_numbers(df, order, name="__r")
    n = df.agg(F.count(F.lit(1)).alias("__auc_n"))
    j = ranked.crossJoin(F.broadcast(n))
    bucket = F.when(F.col("__auc_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("__r") - 1) * F.lit(q) / (F.col("__auc_n") - 1))))
    return j.withColumn(name, bucket.cast("int")).drop("__r", "__auc_n")


def top_values(df: DataFrame, col: str, k: int, min_rows: int = 0) -> DataFrame:
    """The k most frequent non-null values (ties by value), as a small table."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__rows"))
    if min_rows:
        counts = counts.filter(F.col("__rows") >= min_rows)
    return counts.orderBy(F.col("__rows").desc(), F.col(col).asc()).limit(k)


def quantile_edges(df: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """One row with an ordered array of exact quantiles."""
    q = exact_quantiles(df, col, probs)
    return q.agg(F.array_sort(F.collect_list(F.struct("prob", "value"))).alias("__e")) \
        .select(F.transform("__e", lambda s: s["value"]).alias("edges"))


def value_quartiles(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``key, column, quartile`` for every value of the numeric ``columns`` that is neither
    null nor NaN. Quartile ``q1`` to ``q4`` is a range between exact quartile points,
    closed on the right; equal points are merged, so a constant column has only ``q1``."""
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("v")).select(
        key, "v.column", "v.x").filter("x is not null and not isnan(x)")
    points = exact_quantiles(long, "x", [0.0, 0.25, 0.5, 0.75, 1.0], by=["column"])
    edges = points.groupBy("column").agg(F.collect_set("value").alias("edges"))
    below = F.size(F.filter("edges", lambda edge: edge < F.col("x")))
    return long.join(F.broadcast(edges), "column").select(
        key, "column", F.concat(F.lit("q"), F.greatest(below, F.lit(1))).alias("quartile"))


def segment_scores(df: DataFrame, segments: DataFrame, key: str, user: str, label: str = "click",
                   score: str = "score") -> DataFrame:
    """Size, means, calibration error, AUC and mean NDCG per ``user`` of every segment.
    ``segments`` has a row ``key, segment_col, segment`` for each membership of a row."""
    by = ["segment_col", "segment"]
    rows = checkpointed(df.select(key, user, label, score).join(segments, key))
    means = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_pred"),
                                  F.avg(F.col(label).cast("double")).alias("mean_true"))
    ranking = grouped_ndcg(rows.filter(F.col(user).isNotNull()), [*by, user], label, score, tie=key)
    return (means.join(ece(rows, label, score, by=by), by).join(auc(rows, label, score, by=by), by)
            .join(ranking.groupBy(*by).agg(F.avg("ndcg").alias("user_ndcg")), by, "left").na.fill(0.0, ["user_ndcg"]))
