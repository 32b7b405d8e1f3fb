"""Declared schemas of the raw listing-ad tables."""

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "businesses": _struct(
        ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("postal_code", S),
        ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L), ("is_open", I),
        ("attributes", T.MapType(S, S)), ("categories", S)),
    "users": _struct(
        ("user_id", S), ("name", S), ("member_since", S), ("review_count", L), ("average_stars", D),
        ("fans", L), ("elite", S)),
    "reviews": _struct(
        ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L), ("funny", L),
        ("cool", L), ("text", S), ("date", S)),
    "campaigns": _struct(
        ("campaign_id", S), ("business_id", S), ("campaign_name", S), ("bid_strategy", S),
        ("value_per_click", D), ("target_city", S), ("target_cuisine", S), ("start_ts", TS), ("end_ts", TS)),
    "budget_updates": _struct(
        ("update_id", L), ("campaign_id", S), ("budget", D), ("updated_at", TS), ("source", S)),
    "ad_requests": _struct(
        ("request_id", L), ("user_id", S), ("request_ts", TS), ("search_city", S), ("search_query", S),
        ("n_slots", I)),
    "auction_candidates": _struct(
        ("request_id", L), ("cand_seq", I), ("business_id", S), ("campaign_id", S), ("bid", D),
        ("predicted_ctr", D)),
    "impressions": _struct(
        ("impression_id", L), ("ts", TS), ("user_id", S), ("business_id", S), ("campaign_id", S),
        ("campaign_city", S), ("campaign_cuisine", S), ("ad_position", L), ("bid_amount", D),
        ("price_distance", D), ("y_prob", D), ("click", I), ("split", S)),
    "win_notices": _struct(
        ("notice_id", L), ("request_id", L), ("campaign_id", S), ("price", D), ("event_ts", TS),
        ("received_ts", TS)),
    "user_preferences": _struct(("user_id", S), ("preferred_cuisine", S), ("updated_at", TS)),
    "fm_weights": _struct(("field", S), ("token", S), ("w", D), ("v", T.ArrayType(D))),
}

# Tables whose key never repeats: reading them needs no deduplication shuffle.
UNIQUE_TABLES = {"businesses", "users", "campaigns", "ad_requests", "user_preferences", "fm_weights"}

# Rows sharing these columns are copies of one another; deduplicating on them is exact.
ROW_KEYS = {
    "businesses": ["business_id"],
    "users": ["user_id"],
    "reviews": ["review_id"],
    "campaigns": ["campaign_id"],
    "budget_updates": ["update_id"],
    "ad_requests": ["request_id"],
    "auction_candidates": ["request_id", "cand_seq"],
    "impressions": ["impression_id"],
    "win_notices": ["notice_id"],
    "user_preferences": ["user_id"],
    "fm_weights": ["field", "token"],
}
