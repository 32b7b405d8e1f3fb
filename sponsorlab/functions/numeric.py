"""Numeric helpers: clipping, logits, sigmoids and seeded hash order keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clip(col, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; null stays null (least/greatest would skip it)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def clipped_logit(col, eps: float) -> Column:
    q = clip(col, eps, 1.0 - eps)
    return F.log(q / (F.lit(1.0) - q))


def sigmoid(col) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(col)))


def safe_log1p(col) -> Column:
    """ln(1 + max(x, 0)); 0 when x is missing."""
    return F.coalesce(F.log1p(F.greatest(_c(col).cast("double"), F.lit(0.0))), F.lit(0.0))


def finite_or_zero(col) -> Column:
    """Null, NaN and infinite become 0."""
    c = _c(col).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def seeded_order_key(seed: int, *parts) -> Column:
    """Lower-case hex md5 of 'seed:part1:part2...': a random order that does not
    depend on partitioning or file order."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(_c(p).cast("string"))
    return F.md5(F.concat_ws(":", *pieces))
