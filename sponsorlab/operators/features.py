"""Feature engineering over the restaurant tables.

Every group statistic (city means, cuisine counts, price medians, user
profiles) is one hash aggregate joined back on its key. Aggregates are small
relative to the fact tables, so adaptive execution turns those joins into
broadcasts from measured sizes and splits skewed partitions otherwise; a hot
city or cuisine never pins one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions import timeparts as TP
from sponsorlab.functions.numeric import safe_log1p

RARE_CUISINE_THRESHOLD = 50
DEFAULT_PRICE = 2.0
DEFAULT_USER_RATING = 3.5
DAYS_PER_YEAR = 365.25

# Dense interaction features that are standardized, in feature-layout order.
SCALED_DENSE = ["rating_vs_city_avg", "restaurant_log_review_count", "price_range",
                "avg_rating_given", "user_log_review_count", "account_age_years"]
# Sparse features in layout order; the dense layout adds the two unscaled flags.
SPARSE_FEATURES = ["primary_cuisine", "city_encoded", "top_cuisine_preference", "time_of_day", "day_of_week"]
DENSE_FEATURES = SCALED_DENSE[:3] + ["price_missing"] + SCALED_DENSE[3:] + ["is_weekend"]


def restaurants(businesses: DataFrame) -> DataFrame:
    """Businesses whose trimmed category tokens include 'restaurants' in any case."""
    return businesses.filter(TX.is_restaurant("categories"))


def with_cuisine(df: DataFrame, threshold: int | None = RARE_CUISINE_THRESHOLD) -> DataFrame:
    """Add tokens, primary_cuisine_raw, cuisine_count and primary_cuisine
    (raw cuisines held by fewer than ``threshold`` rows become 'Other')."""
    df = df.withColumn("tokens", TX.category_tokens("categories"))
    df = df.withColumn("primary_cuisine_raw", TX.primary_cuisine(F.col("tokens")))
    if threshold is None:
        return df.withColumn("primary_cuisine", F.col("primary_cuisine_raw"))
    counts = df.groupBy("primary_cuisine_raw").agg(F.count(F.lit(1)).alias("cuisine_count"))
    df = df.join(counts, "primary_cuisine_raw", "left")
    return df.withColumn("primary_cuisine", F.when(F.col("cuisine_count") < threshold, F.lit(TX.OTHER_CUISINE))
                         .otherwise(F.col("primary_cuisine_raw")))


def with_city_stats(df: DataFrame) -> DataFrame:
    """Add normalized city, the city's mean stars and the gap to it."""
    df = df.withColumn("city", TX.normalize_city("city"))
    means = df.groupBy("city").agg(F.avg("stars").alias("city_avg_stars"))
    return (df.join(means, "city", "left")
            .withColumn("rating_vs_city_avg", F.col("stars") - F.col("city_avg_stars"))
            .withColumn("log_review_count", safe_log1p("review_count")))


def with_imputed_price(df: DataFrame) -> DataFrame:
    """Fill missing prices from medians of (city, cuisine), city, cuisine, all, then 2.0.

    One cube aggregate computes all four levels of exact medians in a single
    shuffle; only the non-null parsed prices take part.
    """
    df = df.withColumn("parsed_price", TX.parse_price("attributes"))
    df = df.withColumn("price_missing", F.col("parsed_price").isNull().cast("int"))
    cube = (df.cube("city", "primary_cuisine")
            .agg(F.median("parsed_price").alias("m"), F.grouping_id().alias("g")))
    both = cube.filter(F.col("g") == 0).select("city", "primary_cuisine", F.col("m").alias("m_cc"))
    city = cube.filter(F.col("g") == 1).select("city", F.col("m").alias("m_c"))
    cuisine = cube.filter(F.col("g") == 2).select("primary_cuisine", F.col("m").alias("m_q"))
    overall = cube.filter(F.col("g") == 3).select(F.col("m").alias("m_all"))
    out = (df.join(both, ["city", "primary_cuisine"], "left")
           .join(city, "city", "left")
           .join(cuisine, "primary_cuisine", "left")
           .crossJoin(F.broadcast(overall)))
    return out.withColumn("price_range", F.coalesce("parsed_price", "m_cc", "m_c", "m_q", "m_all",
                                                    F.lit(DEFAULT_PRICE)))


def business_features(businesses: DataFrame, threshold: int = RARE_CUISINE_THRESHOLD) -> DataFrame:
    """Fitted per-restaurant features: city, bucketed cuisine, rating gap,
    log review count and imputed price."""
    df = with_cuisine(restaurants(businesses), threshold)
    df = with_city_stats(df)
    df = with_imputed_price(df)
    return df.select("business_id", "city", "primary_cuisine", "stars", "rating_vs_city_avg",
                     "log_review_count", "price_range", "price_missing")


def top_by_count(df: DataFrame, key: str, value: str, count_col: str = "n") -> DataFrame:
    """Per key, the value with the greatest count, ties to the smallest value."""
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col(count_col).alias("n")),
                    F.struct((-F.col(count_col)).alias("neg"), F.col(value).alias("v")))
    return df.groupBy(key).agg(best.alias("b")).select(key, F.col("b.v").alias(value), F.col("b.n").alias(count_col))


def city_top_cuisine(biz: DataFrame) -> DataFrame:
    """Per city, the cuisine of the most distinct restaurants, ties alphabetical."""
    counts = biz.groupBy("city", "primary_cuisine").agg(F.countDistinct("business_id").alias("restaurants"))
    top = top_by_count(counts, "city", "primary_cuisine", "restaurants")
    return top.select("city", F.col("primary_cuisine").alias("top_cuisine"), "restaurants")


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews once each, with a date that parses as 'yyyy-MM-dd HH:mm:ss'."""
    r = reviews.dropDuplicates(["review_id"]).withColumn("review_ts", TP.parse_datetime("date"))
    return r.filter(F.col("review_ts").isNotNull())


def user_profile(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user: mean stars given, review count and its log, and account age in
    years at the latest usable review date over all reviews."""
    r = usable_reviews(reviews)
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"),
                                        F.avg("stars").alias("user_avg"))
    overall = r.agg(F.avg("stars").alias("global_avg"), F.max("review_ts").alias("as_of"))
    u = (users.select("user_id", "member_since")
         .withColumn("signup_ts", TP.parse_datetime_or_date("member_since"))
         .join(per_user, "user_id", "left")
         .crossJoin(F.broadcast(overall)))
    days = (F.unix_micros(F.col("as_of").cast("timestamp")) - F.unix_micros(F.col("signup_ts").cast("timestamp"))) \
        / F.lit(86400.0 * 1e6)
    n = F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint")
    return u.select(
        "user_id",
        n.alias("review_count"),
        F.coalesce("user_avg", "global_avg", F.lit(DEFAULT_USER_RATING)).alias("avg_rating_given"),
        F.log1p(n.cast("double")).alias("log_review_count"),
        (F.floor(days) / F.lit(DAYS_PER_YEAR)).alias("account_age_years"),
    )


def unparseable_signups(users: DataFrame) -> DataFrame:
    return (users.withColumn("signup_ts", TP.parse_datetime_or_date("member_since"))
            .filter(F.col("signup_ts").isNull()).select("user_id", "member_since"))


def user_top_cuisine(reviews: DataFrame, biz: DataFrame) -> DataFrame:
    """Each user's most reviewed bucketed cuisine among listed restaurants."""
    r = usable_reviews(reviews).select("user_id", "business_id")
    j = r.join(biz.select("business_id", "primary_cuisine"), "business_id", "inner")
    counts = j.groupBy("user_id", "primary_cuisine").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("user_id").agg(
        F.min_by(F.struct(F.col("primary_cuisine").alias("v"), F.col("reviews").alias("n")),
                 F.struct((-F.col("reviews")).alias("neg"), F.col("primary_cuisine").alias("v"))).alias("b"),
        F.sum("reviews").alias("total_reviews"))
    return totals.select("user_id", F.col("b.v").alias("top_cuisine"), F.col("b.n").alias("reviews"),
                         F.col("total_reviews").cast("bigint"))


def _indexed(tokens: DataFrame, feature: str) -> DataFrame:
    """Zero-based index in code-point order. The input is a distinct token set
    (a vocabulary, bounded by the dimension's cardinality), so one ordered
    window over it is cheap."""
    w = Window.orderBy("token")
    t = tokens.distinct()
    return t.select(F.lit(feature).alias("feature"), "token",
                    (F.row_number().over(w) - 1).cast("int").alias("idx"),
                    F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("vocab_size"))


def _fixed_vocab(spark, feature: str, tokens: list[str]) -> DataFrame:
    rows = [(feature, t, i, len(tokens)) for i, t in enumerate(tokens)]
    return spark.createDataFrame(rows, "feature string, token string, idx int, vocab_size int")


def build_vocabularies(biz: DataFrame) -> DataFrame:
    """Vocabularies of the five sparse features: cuisines and top-cuisine
    preference (with 'Other'), cities (with 'Unknown'), and the fixed calendar codes."""
    spark = biz.sparkSession
    cuisines = biz.select(F.col("primary_cuisine").alias("token")).unionByName(
        spark.range(1).select(F.lit(TX.OTHER_CUISINE).alias("token")))
    cities = biz.select(F.col("city").alias("token")).unionByName(
        spark.range(1).select(F.lit(TX.UNKNOWN_CITY).alias("token")))
    return (_indexed(cuisines, "primary_cuisine")
            .unionByName(_indexed(cuisines, "top_cuisine_preference"))
            .unionByName(_indexed(cities, "city_encoded"))
            .unionByName(_fixed_vocab(spark, "time_of_day", TP.TIME_OF_DAY))
            .unionByName(_fixed_vocab(spark, "day_of_week", TP.DAY_OF_WEEK)))


def feature_spec(vocab: DataFrame, embedding_dim: int = 8) -> list[dict]:
    """Ordered layout of the 5 sparse and 8 dense features (vocabulary sizes
    are read from the small vocabulary table)."""
    sizes = {r["feature"]: r["vocab_size"] for r in
             vocab.groupBy("feature").agg(F.max("vocab_size").alias("vocab_size")).collect()}
    spec = [{"name": f, "type": "sparse", "vocab_size": int(sizes.get(f, 0)), "embedding_dim": embedding_dim}
            for f in SPARSE_FEATURES]
    spec += [{"name": f, "type": "dense"} for f in DENSE_FEATURES]
    return spec


def review_rows(reviews: DataFrame, biz: DataFrame, profile: DataFrame) -> DataFrame:
    """Usable reviews with the unscaled dense features of their business and user."""
    r = usable_reviews(reviews).select("review_id", "user_id", "business_id", "review_ts")
    b = biz.select("business_id", "rating_vs_city_avg", F.col("log_review_count").alias("restaurant_log_review_count"),
                   "price_range")
    u = profile.select("user_id", "avg_rating_given", F.col("log_review_count").alias("user_log_review_count"),
                       "account_age_years")
    j = r.join(b, "business_id", "left").join(u, "user_id", "left")
    return j.select(
        "review_id", "user_id", "business_id", "review_ts",
        F.coalesce("rating_vs_city_avg", F.lit(0.0)).alias("rating_vs_city_avg"),
        F.coalesce("restaurant_log_review_count", F.lit(0.0)).alias("restaurant_log_review_count"),
        F.coalesce("price_range", F.lit(DEFAULT_PRICE)).alias("price_range"),
        F.coalesce("avg_rating_given", F.lit(DEFAULT_USER_RATING)).alias("avg_rating_given"),
        F.coalesce("user_log_review_count", F.lit(0.0)).alias("user_log_review_count"),
        F.coalesce("account_age_years", F.lit(0.0)).alias("account_age_years"))


def scaling_stats(rows: DataFrame) -> DataFrame:
    """Mean and population deviation (1 when 0) of each scaled feature, in one aggregate."""
    aggs = []
    for f in SCALED_DENSE:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__sd")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__sd`" for f in SCALED_DENSE)
    long = wide.selectExpr(f"stack({len(SCALED_DENSE)}, {stack}) as (feature, mean, sd)")
    return long.select("feature", "mean", F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0))
                       .otherwise(F.col("sd")).alias("scale"))


def apply_scaling(df: DataFrame, stats: DataFrame, features: list[str] = SCALED_DENSE) -> DataFrame:
    """Z-score the named columns with a one-row pivot of the statistics."""
    pivot = stats.agg(*[F.max(F.when(F.col("feature") == f, F.struct("mean", "scale"))).alias(f"__s_{f}")
                        for f in features])
    out = df.crossJoin(F.broadcast(pivot))
    for f in features:
        out = out.withColumn(f, (F.col(f) - F.col(f"__s_{f}.mean")) / F.col(f"__s_{f}.scale"))
    return out.drop(*[f"__s_{f}" for f in features])


def vocab_codes(vocab: DataFrame, feature: str, token_col: str, code_col: str) -> DataFrame:
    return vocab.filter(F.col("feature") == feature).select(F.col("token").alias(token_col),
                                                            F.col("idx").alias(code_col))
