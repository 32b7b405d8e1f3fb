"""Order-dependent building blocks that stay distributed.

A window without a partition key runs in a single task, and a window keyed by
a hot group puts that whole group in one task. The helpers here avoid both:
rows are cut into value ranges (approximate quantiles are only used to choose
cut points, so results stay exact), per-range totals give each range its
offset, and the running sum inside a range is an ordinary window partitioned
by (group, range). Ties never straddle a range because the range is a function
of the ordering value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed

#: Rows of a range, and how many ranges a group is cut into at least and at most.
ROWS_PER_RANGE = 500_000
FEWEST_RANGES, MOST_RANGES = 8, 10_000
#: Cut points of all groups together that every task may hold.
SHARED_CUTS = 1_000_000


def range_count(rows: int) -> int:
    return min(max(rows // ROWS_PER_RANGE, FEWEST_RANGES), MOST_RANGES)


def _range_index(df: DataFrame, seg: list[str], fine: str, ranges: int) -> DataFrame:
    """Add ``__range``, the number of cut points below the ordering value. Every
    ``step``-th cut point is tried first, so a row looks at a few of them only."""
    step = math.isqrt(ranges - 1) + 1
    x = F.col(fine).cast("double")
    bounds = F.percentile_approx(x, [i / ranges for i in range(1, ranges)], 20 * max(ranges, 500))
    cuts = df.groupBy(*seg).agg(bounds.alias("__bounds")).withColumn(
        "__coarse", F.filter("__bounds", lambda _, i: i % step == step - 1))
    if seg:
        # A shuffle would bring all rows of a group into one task, so few groups share their cut points.
        cuts = checkpointed(cuts)
        joined = df.join(F.broadcast(cuts) if cuts.count() * ranges <= SHARED_CUTS else cuts, seg, "left")
    else:
        joined = df.crossJoin(F.broadcast(cuts))
    below = lambda values: F.size(F.filter(values, lambda bound: bound < x))
    skipped = below(F.col("__coarse")) * step
    return joined.withColumn("__range", F.coalesce(skipped + below(F.slice("__bounds", skipped + 1, step)), F.lit(0))).drop(
        "__bounds", "__coarse")


def prefix_sums(df: DataFrame, order: list[str], values: list[str], by: list[str] | None = None,
                ranges: int | None = None, prefix: str = "cum_", tie: list[str] | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in ``order`` then ``tie`` within each ``by`` group.

    ``order[-1]`` must be numeric; ``by + order + tie`` must be unique per row.
    Leading order columns are coarse levels (their distinct combinations per
    group should be modest, e.g. positions or segments). ``tie`` columns only
    break ties of the last order column, so ties stay inside one range.

    The input is read three times (cut points, range totals, windowed pass), so it
    is first written once as a reliable checkpoint. Its size sets the number of
    ranges, unless ``ranges`` is given.
    """
    by = list(by or [])
    tie = list(tie or [])
    df = checkpointed(df)
    ranges = ranges or range_count(df.count())
    coarse, fine = list(order[:-1]), order[-1]
    seg = by + coarse
    ranged = _range_index(df, seg, fine, ranges)
    totals = ranged.groupBy(*seg, "__range").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    w_off = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(*coarse, "__range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*seg, "__range", *[F.coalesce(F.sum(f"__t_{v}").over(w_off), F.lit(0))
                                               .alias(f"__o_{v}") for v in values])
    j = ranged.join(offsets, seg + ["__range"], "left")
    w_in = Window.partitionBy(*seg, "__range").orderBy(fine, *tie).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        j = j.withColumn(f"{prefix}{v}", F.col(f"__o_{v}") + F.sum(v).over(w_in))
    return j.drop("__range", *[f"__o_{v}" for v in values])


def row_numbers(df: DataFrame, order: list[str], by: list[str] | None = None, name: str = "row_number",
                ranges: int | None = None, tie: list[str] | None = None) -> DataFrame:
    """1-based row number in ``order`` then ``tie`` (unique per row) within ``by`` groups."""
    out = prefix_sums(df.withColumn("__one", F.lit(1)), order, ["__one"], by, ranges, prefix="__cum", tie=tie)
    return out.withColumn(name, F.col("__cum__one").cast("bigint")).drop("__one", "__cum__one")


def exact_quantiles(df: DataFrame, col: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (pandas' default), by distributed rank selection.

    Returns one row per group and probability: (by..., prob, value). Values are
    first counted per distinct value, so repeated values cost nothing; then the
    order statistics at floor and ceil of (n - 1) * p are picked by their
    cumulative counts, against a tiny table of target ranks.
    """
    by = list(by or [])
    spark = df.sparkSession
    vals = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    cum = prefix_sums(vals, [col], ["__n"], by, prefix="__cum")
    sizes = vals.groupBy(*by).agg(F.sum("__n").alias("__total"))
    targets = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    t = sizes.crossJoin(F.broadcast(targets)).withColumn("__h", (F.col("__total") - 1) * F.col("prob"))
    t = t.withColumn("__lo", F.floor("__h")).withColumn("__hi", F.ceil("__h"))
    picks = (t.select(*by, "prob", "__h", "__lo", F.lit("lo").alias("__which"), F.col("__lo").alias("__k"))
             .unionByName(t.select(*by, "prob", "__h", "__lo", F.lit("hi").alias("__which"), F.col("__hi").alias("__k"))))
    cond = [(F.col("__k") >= F.col("__cum__n") - F.col("__n")) & (F.col("__k") < F.col("__cum__n"))]
    c = cum.select(*[F.col(b).alias(f"__c_{b}") for b in by], F.col(col).alias("__v"), "__n", "__cum__n")
    for b in by:
        cond.append(F.col(b).eqNullSafe(F.col(f"__c_{b}")))
    cond_all = cond[0]
    for x in cond[1:]:
        cond_all = cond_all & x
    hit = picks.join(c, cond_all, "inner")
    both = hit.groupBy(*by, "prob", "__h", "__lo").agg(
        F.max(F.when(F.col("__which") == "lo", F.col("__v"))).alias("__vlo"),
        F.max(F.when(F.col("__which") == "hi", F.col("__v"))).alias("__vhi"))
    frac = F.col("__h") - F.col("__lo")
    return both.select(*by, "prob", (F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * frac).alias("value"))


def number_texts(df: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct non-null texts of ``column`` and their 0-based number in code point order.

    Texts are sorted into ranges, numbered within each, and shifted by the sizes of the
    ranges before; only those sizes, one per range, are ever in one task.
    """
    texts = df.select(column).filter(F.col(column).isNotNull()).distinct()
    ranged = checkpointed(texts.repartitionByRange(column).withColumn("__range", F.spark_partition_id()))
    before = Window.partitionBy(F.lit(0)).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(column)) - 1
    return ranged.join(F.broadcast(shifts), "__range").select(column, (place + F.col("__shift")).alias(name))
