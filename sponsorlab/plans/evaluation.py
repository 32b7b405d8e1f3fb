"""Evaluation and calibration jobs over the impression log's test split."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sponsorlab.functions.numeric import clipped_logit, sigmoid
from sponsorlab.operators import calibration as C
from sponsorlab.operators import metrics as M
from sponsorlab.operators import scoring as S
from sponsorlab.session import checkpointed, run_dir
from sponsorlab.sources.files import write_json
from sponsorlab.sources.tables import load_candidates, read_distinct, read_requests


def _impressions(spark, root):
    return read_distinct(spark, root, "impressions")


def _split(spark, root, name):
    return read_distinct(spark, root, "impressions", where=F.col("split") == name)


def _test(spark, root):
    return _split(spark, root, "test")


def evaluation_report(df: DataFrame, label: str = "click", score: str = "score",
                      segment_cols: list[str] = ("campaign_cuisine",), top_n: int = 20,
                      auc_min_rows: int = 10, ece_min_rows: int = 50, k: int = 10) -> DataFrame:
    """Long table (metric, segment_col, segment, value): AUC, log loss, ECE,
    NDCG@k, then per-segment AUC and ECE of the most frequent values."""
    # The impression id breaks ties between equal scores.
    df = checkpointed(df.select("impression_id", label, score, *(c for c in segment_cols if c in df.columns)))
    none = F.lit(None).cast("string")
    glob = (M.auc(df, label, score).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
            .unionByName(M.log_loss(df, label, score).select(F.lit("log_loss").alias("metric"),
                                                              F.col("log_loss").alias("value")))
            .unionByName(M.ece(df, label, score).select(F.lit("ece").alias("metric"), F.col("ece").alias("value")))
            .unionByName(M.ndcg_at_k(df, label, score, k=k).select(F.lit(f"ndcg_at_{k}").alias("metric"),
                                                                    F.col("ndcg").alias("value"))))
    out = glob.select("metric", none.alias("segment_col"), none.alias("segment"), "value")
    for col in segment_cols:
        if col not in df.columns:
            continue
        top = M.top_values(df, col, top_n)
        seg = df.join(F.broadcast(top), col, "left_semi")
        sizes = seg.groupBy(col).agg(F.count(F.lit(1)).alias("__rows"))
        a = (M.auc(seg, label, score, by=[col]).join(sizes, col)
             .filter(F.col("__rows") >= auc_min_rows)
             .select(F.lit("segment_auc").alias("metric"), F.lit(col).alias("segment_col"),
                     F.col(col).cast("string").alias("segment"), F.col("auc").alias("value")))
        e = (M.ece(seg, label, score, by=[col]).join(sizes, col)
             .filter(F.col("__rows") >= ece_min_rows)
             .select(F.lit("segment_ece").alias("metric"), F.lit(col).alias("segment_col"),
                     F.col(col).cast("string").alias("segment"), F.col("ece").alias("value")))
        out = out.unionByName(a).unionByName(e)
    return out


def evaluate_ctr_model(spark: SparkSession, root: str) -> DataFrame:
    """Report of the logged serving score on the test split; written as a table."""
    t = _test(spark, root).withColumnRenamed("y_prob", "score")
    path = os.path.join(run_dir(spark, "evaluate_ctr_model"), "report")
    evaluation_report(t).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SEGMENT_CATEGORIES = ["restaurant_cuisine", "campaign_city"]
SEGMENT_NUMBERS = ["ad_position", "bid_amount", "price_distance"]


def segment_report(spark: SparkSession, root: str, top_n: int = 20, min_rows: int = 50) -> DataFrame:
    """Where the logged score fails on the test split: its quality overall, for the most
    frequent cuisines and cities, and by quartile of position, price and price distance.
    Written as a table."""
    test = checkpointed(S.impression_tokens(_test(spark, root), read_distinct(spark, root, "businesses")).select(
        "impression_id", "user_id", "click", "y_prob", *SEGMENT_CATEGORIES, *SEGMENT_NUMBERS))
    segments = test.select("impression_id", F.lit("all").alias("segment_col"), F.lit("all").alias("segment")).unionByName(
        M.value_quartiles(test, SEGMENT_NUMBERS, "impression_id").select(
            "impression_id", F.col("column").alias("segment_col"), F.col("quartile").alias("segment")))
    for column in SEGMENT_CATEGORIES:
        top = M.top_values(test, column, top_n, min_rows).select(column)
        segments = segments.unionByName(test.join(F.broadcast(top), column).select(
            "impression_id", F.lit(column).alias("segment_col"), F.col(column).alias("segment")))
    path = os.path.join(run_dir(spark, "segment_report"), "report")
    M.segment_scores(test, segments, "impression_id", "user_id", score="y_prob").select(
        "segment_col", "segment", "rows", "mean_pred", "mean_true", "ece", "auc", "user_ndcg").write.parquet(path)
    return spark.read.parquet(path)


def reliability_ece(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width reliability bins of the logged score, empty bins kept."""
    r = M.reliability(_test(spark, root), "click", "y_prob")
    return r.select("bin", "count", "mean_score", "mean_label", "ece")


def quantile_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration curve on ten equal-frequency bins of the logged score."""
    t = _test(spark, root)
    edges = M.quantile_edges(t, "y_prob", [i / 10 for i in range(11)])
    interior = edges.select(F.slice("edges", 2, 9).alias("inner"))
    j = t.crossJoin(F.broadcast(interior))
    p = F.col("y_prob")
    j = j.withColumn("bin", F.size(F.filter("inner", lambda e: e < p)).cast("int"))
    return j.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"), F.avg("y_prob").alias("mean_score"),
                                F.avg(F.col("click").cast("double")).alias("click_rate"))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the logged score at every distinct threshold."""
    return M.roc_curve(_test(spark, root), "click", "y_prob")


def grouped_ndcg(spark: SparkSession, root: str) -> DataFrame:
    """NDCG@10 of the logged score per user, plus the unweighted mean."""
    t = _test(spark, root).filter(F.col("user_id").isNotNull())
    per = checkpointed(M.grouped_ndcg(t, "user_id", "click", "y_prob"))
    mean = per.agg(F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("ndcg")).select(
        F.lit("__mean__").alias("user_id"), F.lit(None).cast("bigint").alias("rows"), "ndcg")
    return per.unionByName(mean)


def quartile_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the logged score within rank quartiles of ad position."""
    t = M.rank_quantile(_test(spark, root), ["ad_position", "impression_id"], 4, "quartile")
    stats = t.groupBy("quartile").agg(F.count(F.lit(1)).alias("rows"), F.min("ad_position").alias("min_position"),
                                      F.max("ad_position").alias("max_position"))
    a = M.auc(t, "click", "y_prob", by=["quartile"])
    return stats.join(a, "quartile", "left").select("quartile", "rows", "min_position", "max_position", "auc")


def _slice_stats(df: DataFrame, kind: str, slice_col: str) -> DataFrame:
    s = df.groupBy(slice_col).agg(F.count(F.lit(1)).alias("rows"), F.sum("click").cast("bigint").alias("clicks"))
    a = M.auc(df, "click", "y_prob", by=[slice_col])
    return s.join(a, slice_col, "left").select(F.lit(kind).alias("slice_kind"), F.col(slice_col).alias("slice"),
                                               "rows", "clicks", "auc")


def error_slices(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC for the five most frequent training cuisines against the rest,
    and per ad position."""
    top5 = M.top_values(_split(spark, root, "train"), "campaign_cuisine", 5).select(
        "campaign_cuisine", F.lit(True).alias("__top"))
    test = _split(spark, root, "test").join(F.broadcast(top5), "campaign_cuisine", "left")
    test = (test.withColumn("cuisine_slice", F.when(F.col("__top"), F.lit("top5")).otherwise(F.lit("rest")))
            .withColumn("position_slice", F.col("ad_position").cast("string")))
    return _slice_stats(test, "cuisine", "cuisine_slice").unionByName(_slice_stats(test, "position", "position_slice"))


def _weights(spark, root):
    return read_distinct(spark, root, "fm_weights")


def _scored(spark, root, df: DataFrame, dense=None, pairwise: bool = True) -> DataFrame:
    toks = S.impression_tokens(df, read_distinct(spark, root, "businesses"))
    return S.fm_logit(toks, _weights(spark, root), dense=dense, pairwise=pairwise)


def fm_score(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-weight factorization-machine score of every impression."""
    return _scored(spark, root, _impressions(spark, root)).select("impression_id", "logit", "score")


NEUTRAL_POSITION = 1.0


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Debiased fixed-weight scores of the test split, written as a prediction table."""
    s = _scored(spark, root, _test(spark, root), dense={"ad_position": F.lit(NEUTRAL_POSITION)})
    path = os.path.join(run_dir(spark, "write_predictions"), "predictions")
    s.select("impression_id", "user_id", "business_id", "click", "score").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def position_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Mean fixed-weight score of test impressions placed at positions 1-10,
    raw and debiased (position forced to 1)."""
    t = _scored(spark, root, _test(spark, root), dense={"ad_position": F.lit(0.0)}, pairwise=True)
    w_pos = _weights(spark, root).filter((F.col("field") == "ad_position") & F.col("token").isNull()) \
        .agg(F.coalesce(F.max("w"), F.lit(0.0)).alias("__wp"))
    e = t.crossJoin(F.broadcast(w_pos)).withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(10))))
    raw = sigmoid(F.col("logit") + F.col("__wp") * F.col("position").cast("double"))
    deb = sigmoid(F.col("logit") + F.col("__wp") * F.lit(NEUTRAL_POSITION))
    return e.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.avg(raw).alias("mean_raw"), F.avg(deb).alias("mean_debiased"))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """AUC and log loss of the logged score and the fixed-weight scorer on the
    same test impressions, joined by impression id."""
    t = _test(spark, root)
    fm = _scored(spark, root, t).select("impression_id", F.col("score").alias("fm"))
    j = t.select("impression_id", "click", F.col("y_prob").alias("logged")).join(fm, "impression_id")
    long = j.unpivot(["impression_id", "click"], ["logged", "fm"], "model", "score")
    rows = long.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    return (rows.join(M.auc(long, "click", "score", by=["model"]), "model")
            .join(M.log_loss(long, "click", "score", by=["model"]), "model")
            .select("model", "rows", "auc", "log_loss"))


def auc_gain_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the fixed-weight scorer minus the logged score's, by user-activity
    tertile and by the ten most frequent test cuisines."""
    activity = _split(spark, root, "train").filter(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    t = _split(spark, root, "test")
    scored = _scored(spark, root, t).select("impression_id", "user_id", "campaign_cuisine", "click", "y_prob",
                                            F.col("score").alias("fm"))
    scored = checkpointed(scored.join(activity, "user_id", "left").withColumn("activity", F.coalesce("activity", F.lit(0))))
    tert = M.rank_quantile(scored, ["activity", "impression_id"], 3, "tertile") \
        .withColumn("kind", F.lit("activity")).withColumn("segment", F.col("tertile").cast("string"))
    top = M.top_values(scored, "campaign_cuisine", 10)
    cu = scored.join(F.broadcast(top), "campaign_cuisine", "left_semi") \
        .withColumn("kind", F.lit("cuisine")).withColumn("segment", F.col("campaign_cuisine"))
    both = tert.select("kind", "segment", "click", "y_prob", "fm").unionByName(
        cu.select("kind", "segment", "click", "y_prob", "fm"))
    rows = both.groupBy("kind", "segment").agg(F.count(F.lit(1)).alias("rows"))
    a_fm = M.auc(both, "click", "fm", by=["kind", "segment"], name="auc_fm")
    a_lg = M.auc(both, "click", "y_prob", by=["kind", "segment"], name="auc_logged")
    return (rows.join(a_fm, ["kind", "segment"], "left").join(a_lg, ["kind", "segment"], "left")
            .select("kind", "segment", "rows", "auc_fm", "auc_logged",
                    (F.col("auc_fm") - F.col("auc_logged")).alias("gain")))


def fm_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC of the fixed scorer with and without its pairwise term."""
    t = _test(spark, root)
    terms = S.fm_terms(S.impression_tokens(t, read_distinct(spark, root, "businesses")), _weights(spark, root))
    both = (terms.select("click", sigmoid(F.col("__linear") + F.col("__pairwise")).alias("full"),
                         sigmoid(F.col("__linear")).alias("no_interaction"))
            .unpivot(["click"], ["full", "no_interaction"], "variant", "score"))
    a = M.auc(both, "click", "score", by=["variant"])
    full = a.filter(F.col("variant") == "full").select(F.col("auc").alias("__full"))
    return a.crossJoin(full).select("variant", "auc", (F.col("__full") - F.col("auc")).alias("auc_drop"))


def feature_strength(spark: SparkSession, root: str) -> DataFrame:
    """Embedding norm per sparse field, |w| per dense field, and the ten
    strongest sparse field pairs by product of norms."""
    w = _weights(spark, root)
    sparse = (w.filter(F.col("v").isNotNull())
              .groupBy("field").agg(F.sqrt(F.sum(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("strength"))
              .select(F.lit("sparse").alias("kind"), F.col("field").alias("name"), "strength"))
    dense = (w.filter(F.col("token").isNull() & (F.col("field") != S.BIAS))
             .select(F.lit("dense").alias("kind"), F.col("field").alias("name"), F.abs("w").alias("strength")))
    a, b = sparse.alias("a"), sparse.alias("b")
    pairs = (a.join(b, F.col("a.name") < F.col("b.name"))
             .select(F.lit("pair").alias("kind"), F.concat_ws("|", "a.name", "b.name").alias("name"),
                     (F.col("a.strength") * F.col("b.strength")).alias("strength"))
             .orderBy(F.col("strength").desc(), F.col("name")).limit(10))
    allr = sparse.unionByName(dense).unionByName(pairs)
    wr = Window.partitionBy("kind").orderBy(F.col("strength").desc(), F.col("name"))
    return allr.withColumn("rank", F.row_number().over(wr).cast("int"))


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Platt scaling fitted on val; test ECE before and after and the gain.
    Writes the calibrator parameters and both reliability tables."""
    a, b = C.platt_fit(_split(spark, root, "val"), "click", "y_prob")
    test = _split(spark, root, "test").withColumn("calibrated", C.platt_apply("y_prob", a, b))
    out = run_dir(spark, "calibration_report")
    write_json(spark, os.path.join(out, "platt.json"), {"a": a, "b": b, "clip": C.PLATT_CLIP})
    rel = (M.reliability(test, "click", "y_prob").withColumn("score_name", F.lit("raw"))
           .unionByName(M.reliability(test, "click", "calibrated").withColumn("score_name", F.lit("calibrated"))))
    rel.write.mode("overwrite").parquet(os.path.join(out, "reliability"))
    before = M.ece(test, "click", "y_prob", name="ece_before")
    after = M.ece(test, "click", "calibrated", name="ece_after")
    return before.crossJoin(after).select(
        F.lit(a).alias("a"), F.lit(b).alias("b"), "ece_before", "ece_after",
        (F.lit(100.0) * (F.col("ece_before") - F.col("ece_after")) / F.greatest(F.col("ece_before"), F.lit(1e-9)))
        .alias("gain_pct"))


def lsq_calibrate(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares logit calibration fitted on val and applied to test."""
    fit = C.lsq_fit(_split(spark, root, "val"), "click", "y_prob")
    test = _split(spark, root, "test").crossJoin(F.broadcast(fit))
    test = test.withColumn("calibrated", sigmoid(F.col("slope") * clipped_logit("y_prob", C.LSQ_CLIP) + F.col("intercept")))
    raw = M.ece(test, "click", "y_prob", name="ece_raw")
    cal = M.ece(test, "click", "calibrated", name="ece_calibrated")
    return fit.crossJoin(raw).crossJoin(cal).select("slope", "intercept", "ece_raw", "ece_calibrated")


def sponsored_listings(spark: SparkSession, root: str) -> DataFrame:
    """Score every request's candidates at a neutral position, rank by expected
    value and price the listings (no slot limit, no budget)."""
    from sponsorlab.operators import auction as A
    from sponsorlab.plans.features import candidate_features
    cands = load_candidates(spark, root)
    feats = candidate_features(cands, read_requests(spark, root),
                               read_distinct(spark, root, "businesses"), read_distinct(spark, root, "campaigns"))
    feats = feats.withColumn("time_of_day", F.col("time_of_day").cast("string")) \
        .withColumn("day_of_week", F.col("day_of_week").cast("string"))
    scored = S.fm_logit(feats, _weights(spark, root),
                        dense={"ad_position": F.lit(NEUTRAL_POSITION), "bid_amount": F.col("bid_amount"),
                               "price_distance": F.lit(0.0)})
    ranked = scored.select("request_id", "cand_seq", "business_id", "campaign_id",
                           F.col("bid_amount").alias("bid"), F.col("score").alias("predicted_ctr"))
    priced = A.price_ranked(A.rank_ads(ranked))
    return priced.select("request_id", "cand_seq", "business_id", "campaign_id", "predicted_ctr", "price", "position")

