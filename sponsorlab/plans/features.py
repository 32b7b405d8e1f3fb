"""Feature jobs over the restaurant and impression tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.functions import text as TX
from sponsorlab.functions import timeparts as TP
from sponsorlab.functions.numeric import finite_or_zero, seeded_order_key
from sponsorlab.operators import features as FE
from sponsorlab.operators.feature_store import FeatureStore
from sponsorlab.operators.ordered import number_texts
from sponsorlab.session import run_dir
from sponsorlab.sources.files import write_json
from sponsorlab.sources.tables import read_distinct, read_requests, read_table

SPLITS = ["train", "val", "test"]


def _businesses(spark, root):
    return read_distinct(spark, root, "businesses")


def _impressions(spark, root):
    return read_distinct(spark, root, "impressions")


def normalize_city(spark: SparkSession, root: str) -> DataFrame:
    """Every business with its normalized city spelling."""
    b = _businesses(spark, root)
    return b.select("business_id", "city", TX.normalize_city("city").alias("city_norm"))


def primary_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Category tokens and primary cuisine of every business (no bucketing)."""
    b = _businesses(spark, root).withColumn("tokens", TX.category_tokens("categories"))
    return b.select("business_id", "tokens", TX.primary_cuisine(F.col("tokens")).alias("primary_cuisine"))


def price_range(spark: SparkSession, root: str) -> DataFrame:
    """Parsed price level of every business, with a missing flag."""
    b = _businesses(spark, root).withColumn("price_range", TX.parse_price("attributes"))
    return b.select("business_id", "price_range", F.col("price_range").isNull().cast("int").alias("price_missing"))


def time_context(spark: SparkSession, root: str) -> DataFrame:
    """Time-of-day bucket, weekday and weekend flag of every impression."""
    i = _impressions(spark, root)
    return i.select("impression_id", TP.time_of_day("ts").alias("time_of_day"),
                    TP.day_of_week("ts").alias("day_of_week"), TP.is_weekend("ts").alias("is_weekend"))


def coerce_features(spark: SparkSession, root: str) -> DataFrame:
    """Total model inputs: non-finite numerics and labels become 0, campaign
    cuisine codes are clamped into the scorer's vocabulary."""
    i = _impressions(spark, root)
    vocab = (read_table(spark, root, "fm_weights").filter(F.col("field") == "campaign_cuisine")
             .select(F.col("token").alias("campaign_cuisine")).filter(F.col("campaign_cuisine").isNotNull())
             .distinct())
    vocab = FE._indexed(vocab.withColumnRenamed("campaign_cuisine", "token"), "campaign_cuisine") \
        .select(F.col("token").alias("campaign_cuisine"), F.col("idx").cast("bigint").alias("raw_code"))
    size = vocab.agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    j = i.join(F.broadcast(vocab), "campaign_cuisine", "left").crossJoin(F.broadcast(size))
    raw = F.coalesce(F.col("raw_code"), F.col("size"))
    j = j.withColumn("raw", raw).withColumn(
        "cuisine_code", F.least(F.greatest(F.col("raw"), F.lit(0).cast("bigint")), F.col("size") - 1))
    clamped = j.agg(F.count_if(F.col("raw") != F.col("cuisine_code")).cast("bigint").alias("clamped"))
    j = j.crossJoin(clamped)
    return j.select("impression_id", finite_or_zero("ad_position").alias("ad_position"),
                    finite_or_zero("bid_amount").alias("bid_amount"),
                    finite_or_zero("price_distance").alias("price_distance"),
                    F.coalesce(F.col("click"), F.lit(0)).cast("int").alias("click"),
                    "cuisine_code", "clamped")


def split_counts(impressions: DataFrame) -> DataFrame:
    used = impressions.filter(F.col("split").isin(*SPLITS))
    per = used.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("click").alias("clicks"))
    tv = (used.filter(F.col("split").isin("train", "val"))
          .agg(F.count(F.lit(1)).alias("rows"), F.sum("click").alias("clicks"))
          .select(F.lit("train_val").alias("split"), "rows", "clicks"))
    out = per.unionByName(tv)
    return out.select("split", F.col("rows").cast("bigint"),
                      F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                      F.when(F.col("rows") > 0, F.col("clicks") / F.col("rows")).alias("ctr"))


def require_splits(counts: DataFrame) -> None:
    """Fail when train, val or test has no rows (the counts table has a few rows)."""
    present = {r["split"]: r["rows"] for r in counts.collect()}
    empty = [s for s in SPLITS if not present.get(s)]
    if empty:
        raise ValueError(f"empty split(s): {', '.join(empty)}")


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rows, clicks and click rate per split and for train plus val; fails on an empty split."""
    counts = split_counts(_impressions(spark, root)).cache()
    require_splits(counts)
    return counts


def sample_rows(spark: SparkSession, root: str, seed: int = 42, n: int = 10_000) -> DataFrame:
    """Exactly n impressions in seeded hash order, independent of partitioning."""
    i = _impressions(spark, root).withColumn("__k", seeded_order_key(seed, "impression_id"))
    return i.orderBy("__k", "impression_id").limit(n).drop("__k")


def bucket_rare_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with raw and bucketed primary cuisine and the raw cuisine's count."""
    r = FE.with_cuisine(FE.restaurants(_businesses(spark, root)))
    return r.select("business_id", "primary_cuisine_raw", F.col("cuisine_count").cast("bigint"), "primary_cuisine")


def business_stats(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with normalized city, city mean rating, gap to it and log review count."""
    r = FE.with_city_stats(FE.restaurants(_businesses(spark, root)))
    return r.select("business_id", "city", "stars", "city_avg_stars", "rating_vs_city_avg", "log_review_count")


def impute_price(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants with price levels filled from group medians."""
    r = FE.with_cuisine(FE.restaurants(_businesses(spark, root)))
    r = r.withColumn("city", TX.normalize_city("city"))
    r = FE.with_imputed_price(r)
    return r.select("business_id", "city", "primary_cuisine", "price_missing", "price_range")


def _business_features(spark, root):
    return FE.business_features(_businesses(spark, root))


def city_top_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the cuisine held by the most restaurants."""
    return FE.city_top_cuisine(_business_features(spark, root))


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user rating habits and account age; users whose signup date does not
    parse are written to a side table."""
    users = read_distinct(spark, root, "users")
    reviews = read_table(spark, root, "reviews")
    FE.unparseable_signups(users).write.mode("overwrite").parquet(
        os.path.join(run_dir(spark, "user_profile"), "unparseable_signups"))
    return FE.user_profile(users, reviews)


def user_top_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most reviewed bucketed cuisine."""
    return FE.user_top_cuisine(read_table(spark, root, "reviews"), _business_features(spark, root))


def build_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Sorted zero-based vocabularies of the five sparse features; the feature
    spec (5 sparse, 8 dense) is written beside them."""
    vocab = FE.build_vocabularies(_business_features(spark, root))
    out = run_dir(spark, "build_vocabularies")
    vocab.write.mode("overwrite").parquet(os.path.join(out, "vocabularies"))
    saved = spark.read.parquet(os.path.join(out, "vocabularies"))
    write_json(spark, os.path.join(out, "feature_spec.json"), FE.feature_spec(saved))
    return saved


def standardize_dense(spark: SparkSession, root: str) -> DataFrame:
    """Mean and scale of the six scaled dense features over review rows."""
    biz = _business_features(spark, root)
    reviews = read_table(spark, root, "reviews")
    profile = FE.user_profile(read_distinct(spark, root, "users"), reviews)
    return FE.scaling_stats(FE.review_rows(reviews, biz, profile))


def enrich_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions with unscaled business and user features and vocabulary codes."""
    imp = _impressions(spark, root).select("impression_id", "business_id", "user_id")
    store = _fitted_store(spark, root)
    p = store.parts
    biz, profile, top, vocab = p["business_features"], p["user_profile"], p["user_top_cuisine"], p["vocabularies"]
    cuisine_codes = FE.vocab_codes(vocab, "primary_cuisine", "primary_cuisine", "fe_primary_cuisine_idx")
    city_codes = FE.vocab_codes(vocab, "city_encoded", "city", "fe_city_idx")
    pref_codes = FE.vocab_codes(vocab, "top_cuisine_preference", "top_cuisine", "fe_top_cuisine_preference_idx")
    b = (biz.join(cuisine_codes, "primary_cuisine", "left").join(city_codes, "city", "left")
         .select("business_id", "rating_vs_city_avg", "log_review_count", "price_range", "price_missing",
                 "fe_primary_cuisine_idx", "fe_city_idx"))
    u = (profile.join(top.select("user_id", "top_cuisine"), "user_id", "left")
         .join(pref_codes, "top_cuisine", "left")
         .select("user_id", "avg_rating_given", F.col("log_review_count").alias("user_log"), "account_age_years",
                 "fe_top_cuisine_preference_idx", F.lit(True).alias("known_user")))
    defaults = vocab.agg(
        F.max(F.when((F.col("feature") == "primary_cuisine") & (F.col("token") == TX.OTHER_CUISINE), F.col("idx")))
        .alias("other_c"),
        F.max(F.when((F.col("feature") == "city_encoded") & (F.col("token") == TX.UNKNOWN_CITY), F.col("idx")))
        .alias("unknown_city"),
        F.max(F.when((F.col("feature") == "top_cuisine_preference") & (F.col("token") == TX.OTHER_CUISINE),
                     F.col("idx"))).alias("other_p"))
    j = imp.join(b, "business_id", "left").join(u, "user_id", "left").crossJoin(F.broadcast(defaults))
    return j.select(
        "impression_id",
        F.coalesce("rating_vs_city_avg", F.lit(0.0)).alias("fe_rating_vs_city_avg"),
        F.coalesce("log_review_count", F.lit(0.0)).alias("fe_restaurant_log_review_count"),
        F.coalesce("price_range", F.lit(FE.DEFAULT_PRICE)).alias("fe_price_range"),
        F.coalesce("price_missing", F.lit(1)).cast("int").alias("fe_price_missing"),
        F.coalesce("fe_primary_cuisine_idx", "other_c").alias("fe_primary_cuisine_idx"),
        F.coalesce("fe_city_idx", "unknown_city").alias("fe_city_idx"),
        F.coalesce("avg_rating_given", F.lit(FE.DEFAULT_USER_RATING)).alias("fe_avg_rating_given"),
        F.coalesce("user_log", F.lit(0.0)).alias("fe_user_log_review_count"),
        # The age of a known user with an unreadable signup date is unknown, not 0.
        F.when(F.col("known_user"), F.col("account_age_years")).otherwise(0.0).alias("fe_account_age_years"),
        F.coalesce("fe_top_cuisine_preference_idx", "other_p").alias("fe_top_cuisine_preference_idx"),
    )


ENCODED_CATEGORICALS = ["campaign_id", "campaign_city", "campaign_cuisine"]
ENCODED_NUMERICS = ["ad_position", "bid_amount", "price_distance"]


def fit_impression_vocab(impressions: DataFrame, columns=ENCODED_CATEGORICALS, split: str = "train") -> DataFrame:
    """(feature, token, idx) over the distinct non-null values of one split."""
    fitted = impressions.filter(F.col("split") == split)
    return reduce(DataFrame.unionByName, [
        number_texts(fitted.select(F.col(c).alias("token")), "token", "idx").select(F.lit(c).alias("feature"), "token", "idx")
        for c in columns])


def encode_with_vocab(impressions: DataFrame, vocab: DataFrame, columns=ENCODED_CATEGORICALS) -> DataFrame:
    out = impressions
    for c in columns:
        v = vocab.filter(F.col("feature") == c)
        codes = v.select(F.col("token").alias(c), F.col("idx").cast("bigint").alias(f"{c}_code"))
        size = v.agg(F.count(F.lit(1)).cast("bigint").alias(f"__{c}_size"))
        out = (out.join(codes, c, "left").crossJoin(F.broadcast(size))
               .withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.col(f"__{c}_size"))))
    return out


def encode_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions coded with train-split vocabularies (unknowns get the size
    as code); numerics zero-filled. The vocabulary and spec are saved."""
    imp = _impressions(spark, root)
    out = run_dir(spark, "encode_impressions")
    fit_impression_vocab(imp).write.mode("overwrite").parquet(os.path.join(out, "vocabularies"))
    vocab = spark.read.parquet(os.path.join(out, "vocabularies"))
    sizes = {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    write_json(spark, os.path.join(out, "feature_spec.json"),
               [{"name": c, "type": "sparse", "vocab_size": int(sizes.get(c, 0)) + 1} for c in ENCODED_CATEGORICALS]
               + [{"name": c, "type": "dense"} for c in ENCODED_NUMERICS])
    enc = encode_with_vocab(imp, vocab)
    return enc.select("impression_id", "split", "click", *[f"{c}_code" for c in ENCODED_CATEGORICALS],
                      *[finite_or_zero(c).alias(c) for c in ENCODED_NUMERICS])


def candidate_features(candidates: DataFrame, requests: DataFrame, businesses: DataFrame,
                       campaigns: DataFrame) -> DataFrame:
    """Model inputs per candidate from its request, business and campaign."""
    req = requests.select("request_id", "user_id", "request_ts")
    biz = businesses.select("business_id", TX.normalize_city("city").alias("restaurant_city"),
                            TX.primary_cuisine(TX.category_tokens("categories")).alias("restaurant_cuisine"))
    camp = campaigns.select("campaign_id", F.col("target_city").alias("campaign_city"),
                            F.col("target_cuisine").alias("campaign_cuisine"))
    j = candidates.join(req, "request_id", "inner").join(biz, "business_id", "left").join(camp, "campaign_id", "left")
    return j.select(
        "request_id", "cand_seq", "user_id", "business_id", "campaign_id",
        F.lit(1.0).alias("ad_position"), F.col("bid").alias("bid_amount"),
        TP.time_of_day("request_ts").alias("time_of_day"), TP.day_of_week("request_ts").alias("day_of_week"),
        F.coalesce("restaurant_city", F.lit(TX.UNKNOWN_CITY)).alias("restaurant_city"),
        F.coalesce("restaurant_cuisine", F.lit(TX.OTHER_CUISINE)).alias("restaurant_cuisine"),
        "campaign_city", "campaign_cuisine")


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of every candidate of signed-in requests; signed-out
    requests are written to a side table."""
    requests = read_requests(spark, root)
    requests.filter(F.col("user_id").isNull()).select("request_id", "request_ts").write.mode("overwrite").parquet(
        os.path.join(run_dir(spark, "request_features"), "requests_without_user"))
    feats = candidate_features(read_distinct(spark, root, "auction_candidates"),
                               requests.filter(F.col("user_id").isNotNull()),
                               _businesses(spark, root), read_distinct(spark, root, "campaigns"))
    return feats


def _fitted_store(spark, root) -> FeatureStore:
    return FeatureStore().fit(_businesses(spark, root), read_table(spark, root, "reviews"),
                              read_distinct(spark, root, "users"))


def fit_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Fit the feature store, save every part, and return the business features."""
    store = _fitted_store(spark, root)
    path = os.path.join(run_dir(spark, "fit_feature_store"), "store")
    store.save(path)
    return spark.read.parquet(os.path.join(path, "business_features"))


def artifact_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the store, then reload it without refitting and return the
    reloaded business features."""
    path = os.path.join(run_dir(spark, "artifact_roundtrip"), "store")
    _fitted_store(spark, root).save(path)
    return FeatureStore.load(spark, path).parts["business_features"]


def transform_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen scaled model features for every usable review interaction."""
    store = _fitted_store(spark, root)
    interactions = FE.usable_reviews(read_table(spark, root, "reviews")).select(
        "review_id", "user_id", "business_id", "date")
    return store.transform(interactions, keep=("review_id", "user_id", "business_id"))
