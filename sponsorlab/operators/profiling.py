"""Exploratory profiles of the restaurant tables and dashboard figures of the ad log."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions.numeric import safe_log1p
from sponsorlab.operators.features import restaurants


def category_counts(biz: DataFrame) -> DataFrame:
    """Distinct restaurants per category token (case kept), ranked by count
    desc then token. The token set is a vocabulary, so one ordered window over
    it is cheap."""
    toks = (restaurants(biz).select("business_id", F.explode(F.array_distinct(TX.category_tokens("categories")))
                                    .alias("category")))
    counts = toks.groupBy("category").agg(F.countDistinct("business_id").alias("businesses"))
    w = Window.orderBy(F.col("businesses").desc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")), toks


def top_categories(biz: DataFrame, k: int = 30) -> DataFrame:
    counts, _ = category_counts(biz)
    return counts.filter(F.col("rank") <= k).select("rank", "category", F.col("businesses").cast("bigint"))


def category_coverage(biz: DataFrame, target: float = 0.8) -> DataFrame:
    """Fewest top categories whose union covers ``target`` of all restaurants."""
    counts, toks = category_counts(biz)
    total = restaurants(biz).agg(F.count(F.lit(1)).alias("total"))
    best = (toks.join(counts.select("category", "rank"), "category")
            .groupBy("business_id").agg(F.min("rank").alias("best")))
    per_rank = best.groupBy("best").agg(F.count(F.lit(1)).alias("n"))
    ranks = counts.select(F.col("rank").alias("k"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    cov = (ranks.join(per_rank, ranks.k == per_rank.best, "left")
           .withColumn("covered", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w))
           .crossJoin(total).withColumn("coverage", F.col("covered") / F.col("total")))
    hit = cov.filter(F.col("coverage") >= target).agg(F.min("k").alias("k_hit"))
    last = cov.agg(F.max("k").alias("k_last"), F.max_by("coverage", "k").alias("cov_last"))
    at = cov.select("k", F.col("coverage").alias("cov_k"))
    j = hit.crossJoin(last).crossJoin(F.broadcast(total))
    j = j.join(at, F.col("k") == F.col("k_hit"), "left")
    return j.select(
        F.coalesce("k_hit", "k_last", F.lit(0)).cast("bigint").alias("categories_needed"),
        F.coalesce("k_last", F.lit(0)).cast("bigint").alias("total_categories"),
        F.coalesce("cov_k", "cov_last", F.lit(0.0)).alias("coverage"),
        F.col("k_hit").isNotNull().alias("reached"))


HISTOGRAM_COLUMNS = [("stars", 25), ("review_count", 80), ("log_review_count", 80)]


def numeric_histograms(biz: DataFrame) -> DataFrame:
    """Equal-width histograms; the maximum goes in the last bin; empty bins kept."""
    r = restaurants(biz).select(F.col("stars").cast("double").alias("stars"),
                                F.col("review_count").cast("double").alias("review_count"),
                                safe_log1p("review_count").alias("log_review_count"))
    r = r.withColumn("log_review_count", F.when(F.col("review_count").isNull(), None)
                     .otherwise(F.col("log_review_count")))
    spark = biz.sparkSession
    parts = []
    for col, bins in HISTOGRAM_COLUMNS:
        x = r.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
        rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
        b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
        counts = x.crossJoin(F.broadcast(rng)).withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
        h = grid.join(counts, "bin", "left").select(
            F.lit(col).alias("column_name"), "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        parts.append(h.filter(F.col("lower").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_distribution(biz: DataFrame) -> DataFrame:
    r = restaurants(biz).withColumn("p", TX.parse_price("attributes"))
    total = r.agg(F.count(F.lit(1)).alias("total"))
    lvl = F.when(F.col("p").isNull(), F.lit("missing")).otherwise(F.col("p").cast("bigint").cast("string"))
    counts = r.groupBy(lvl.alias("price_level")).agg(F.count(F.lit(1)).alias("businesses"))
    return counts.crossJoin(F.broadcast(total)).select(
        "price_level", F.col("businesses").cast("bigint"),
        (F.lit(100.0) * F.col("businesses") / F.col("total")).alias("pct"))


def city_distribution(biz: DataFrame, k: int = 20) -> DataFrame:
    r = restaurants(biz).select("city")
    w = Window.orderBy(F.col("businesses").desc(), F.col("city").asc_nulls_first())
    raw = (r.groupBy("city").agg(F.count(F.lit(1)).alias("businesses"))
           .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn("stage", F.lit("raw")))
    norm = (r.select(TX.normalize_city("city").alias("city")).groupBy("city")
            .agg(F.count(F.lit(1)).alias("businesses"))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("stage", F.lit("normalized")))
    aliases = list(TX.CITY_ALIASES)
    al = (r.select(TX.strip_ws("city").alias("city")).filter(F.col("city").isin(*aliases))
          .groupBy("city").agg(F.count(F.lit(1)).alias("businesses"))
          .withColumn("rank", F.lit(None).cast("int")).withColumn("stage", F.lit("alias")))
    cols = ["stage", F.col("rank").cast("int").alias("rank"), "city", F.col("businesses").cast("bigint")]
    return raw.select(*cols).unionByName(norm.select(*cols)).unionByName(al.select(*cols))


CORRELATION_COLUMNS = ["stars", "review_count", "latitude", "longitude", "is_open", "price_range"]


def correlation_matrix(biz: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present,
    in one aggregate of the unordered pairs; null with < 2 rows or zero variance."""
    r = restaurants(biz).withColumn("price_range", TX.parse_price("attributes"))
    r = r.select(*[F.col(c).cast("double").alias(c) for c in CORRELATION_COLUMNS])
    aggs, pairs = [], []
    for i, a in enumerate(CORRELATION_COLUMNS):
        for b in CORRELATION_COLUMNS[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            key = f"{a}__{b}"
            aggs += [F.count_if(both).alias(f"n_{key}"), F.covar_pop(xa, xb).alias(f"c_{key}"),
                     F.var_pop(xa).alias(f"va_{key}"), F.var_pop(xb).alias(f"vb_{key}")]
            pairs.append((a, b, key))
    wide = r.agg(*aggs)
    rows = []
    for a, b, key in pairs:
        ok = (F.col(f"n_{key}") >= 2) & (F.col(f"va_{key}") > 0) & (F.col(f"vb_{key}") > 0)
        corr = F.when(ok, F.col(f"c_{key}") / F.sqrt(F.col(f"va_{key}") * F.col(f"vb_{key}")))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def ad_kpis(impressions: DataFrame, top_k: int = 10) -> DataFrame:
    def kpis(df, section, name_col):
        g = df.groupBy(name_col) if name_col else df.groupBy()
        out = g.agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").alias("clicks"),
                    F.sum("bid_amount").alias("spend"))
        name = F.col(name_col).cast("string") if name_col else F.lit(None).cast("string")
        return out.select(F.lit(section).alias("section"), name.alias("name"), F.col("impressions").cast("bigint"),
                          F.col("clicks").cast("bigint"),
                          (F.col("clicks") / F.col("impressions")).alias("ctr"), "spend",
                          F.when(F.col("clicks") > 0, F.col("spend") / F.col("clicks")).alias("cpc"))
    by_biz = kpis(impressions, "top_business", "business_id")
    top = by_biz.orderBy(F.col("clicks").desc(), F.col("name").asc()).limit(top_k)
    return kpis(impressions, "all", None).unionByName(kpis(impressions, "cuisine", "campaign_cuisine")).unionByName(top)


def approx_campaign_reach(impressions: DataFrame, log_registers: int = 14) -> DataFrame:
    """Per campaign and day: exact impressions and HyperLogLog reach. Sketches
    merge map-side, so a campaign with a third of all rows costs one sketch per
    task. A sketch grows with its users, so the many small groups stay small; the
    error of a full one is about 1 / sqrt(2 ** log_registers)."""
    i = impressions.filter(F.col("user_id").isNotNull()).withColumn("day", F.to_date("ts"))
    return i.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers)).cast("bigint").alias("reach"))


def approx_price_quantiles(notices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: exact wins and spend, approximate p50 and p95 price
    (Greenwald-Khanna summaries merged across tasks, rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return notices.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("wins"), F.sum("price").alias("total_spend"), q.alias("q")
    ).select("campaign_id", "wins", "total_spend", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


