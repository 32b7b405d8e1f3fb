"""Probability calibration: Platt scaling and least-squares logit fits.

Platt scaling is fitted by Newton's method on the log-likelihood. Each step
is one aggregate over the fitting rows (five sums and the likelihood), so only
a handful of scalars per step reach the driver, whatever the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.functions.numeric import clipped_logit, sigmoid

PLATT_CLIP = 1e-7
LSQ_CLIP = 1e-6


def platt_fit(df: DataFrame, label: str = "click", score: str = "score", eps: float = PLATT_CLIP,
              tol: float = 1e-12, max_iter: int = 100) -> tuple[float, float]:
    """Unregularized maximum-likelihood (a, b) of P(y=1) = sigmoid(a * logit(p) + b)."""
    rows = df.select(clipped_logit(score, eps).alias("x"), F.col(label).cast("double").alias("y")).cache()
    a, b = 1.0, 0.0

    def stats(a_, b_):
        z = F.lit(a_) * F.col("x") + F.lit(b_)
        p = sigmoid(z)
        # log-likelihood written stably: y*z - log(1 + exp(z))
        softplus = F.when(z > 0, z + F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))
        r = p - F.col("y")
        h = p * (F.lit(1.0) - p)
        out = rows.agg(F.sum(F.col("y") * z - softplus).alias("ll"), F.sum(r * F.col("x")).alias("ga"),
                       F.sum(r).alias("gb"), F.sum(h * F.col("x") * F.col("x")).alias("haa"),
                       F.sum(h * F.col("x")).alias("hab"), F.sum(h).alias("hbb")).collect()[0]
        return out

    cur = stats(a, b)
    if cur["hbb"] is None:
        rows.unpersist()
        raise ValueError("no rows to fit the calibrator on")
    for _ in range(max_iter):
        det = cur["haa"] * cur["hbb"] - cur["hab"] ** 2
        if det <= 0 or not math.isfinite(det):
            break
        da = (cur["hbb"] * cur["ga"] - cur["hab"] * cur["gb"]) / det
        db = (cur["haa"] * cur["gb"] - cur["hab"] * cur["ga"]) / det
        step = 1.0
        while True:
            na, nb = a - step * da, b - step * db
            nxt = stats(na, nb)
            if nxt["ll"] >= cur["ll"] - 1e-12 * abs(cur["ll"]) or step < 1e-6:
                break
            step /= 2.0
        moved = max(abs(na - a) / max(abs(a), 1e-12), abs(nb - b) / max(abs(b), 1e-12))
        a, b, cur = na, nb, nxt
        if moved < tol:
            break
    rows.unpersist()
    return float(a), float(b)


def platt_apply(score: str | Column, a: float, b: float, eps: float = PLATT_CLIP) -> Column:
    return sigmoid(F.lit(a) * clipped_logit(score, eps) + F.lit(b))


def lsq_fit(df: DataFrame, label: str = "click", score: str = "score", eps: float = LSQ_CLIP) -> DataFrame:
    """One row: ordinary least-squares slope and intercept of the label on logit(p)."""
    x = clipped_logit(score, eps)
    y = F.col(label).cast("double")
    return df.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))
