"""Text parsing of business attributes: cities, categories and price levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City spellings that name the same place, mapped to the canonical spelling.
CITY_ALIASES = {
    "St. Louis": "Saint Louis",
    "St. Petersburg": "Saint Petersburg",
    "Phx": "Phoenix",
}

UNKNOWN_CITY = "Unknown"
OTHER_CUISINE = "Other"
PRICE_KEY = "RestaurantsPriceRange2"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove all leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def map_city_alias(col) -> Column:
    c = _c(col)
    expr = c
    for alias, canonical in CITY_ALIASES.items():
        expr = F.when(c == F.lit(alias), F.lit(canonical)).otherwise(expr)
    return expr


def clean_city(col) -> Column:
    """Trimmed city with aliases mapped; empty becomes null; case kept."""
    trimmed = strip_ws(col)
    mapped = map_city_alias(trimmed)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(mapped)


def normalize_city(col) -> Column:
    """Like clean_city, but a blank or missing city becomes 'Unknown'."""
    return F.coalesce(clean_city(col), F.lit(UNKNOWN_CITY))


def split_categories(col) -> Column:
    """Comma-split, white-space-trimmed tokens (blanks kept); null gives null."""
    return F.transform(F.split(_c(col), ","), lambda t: strip_ws(t))


def is_restaurant(col="categories") -> Column:
    """True when a trimmed category token equals 'restaurants' in any case."""
    return F.coalesce(F.exists(split_categories(col), lambda t: F.lower(t) == "restaurants"), F.lit(False))


def category_tokens(col="categories") -> Column:
    """Trimmed non-blank tokens other than 'restaurants'; order and repeats kept;
    null categories give an empty list."""
    toks = F.filter(split_categories(col), lambda t: (t != "") & (F.lower(t) != "restaurants"))
    return F.coalesce(toks, F.array().cast("array<string>"))


def primary_cuisine(tokens: Column) -> Column:
    """The longest token; ties to the greatest lower-cased token, then the first
    listed; an empty list gives 'Other'. One array_max over ordered structs."""
    keyed = F.transform(tokens, lambda t, i: F.struct(F.length(t).alias("n"), F.lower(t).alias("low"),
                                                      (-i).alias("neg_i"), t.alias("tok")))
    best = F.array_max(keyed)
    return F.coalesce(best.getField("tok"), F.lit(OTHER_CUISINE))


def strip_quotes(col) -> Column:
    """White space, then single quotes, then double quotes off both ends."""
    s = strip_ws(col)
    s = F.regexp_replace(s, r"^'+|'+$", "")
    return F.regexp_replace(s, r'^"+|"+$', "")


def parse_price(attributes="attributes") -> Column:
    """Price level from the attribute map: a decimal number truncated toward
    zero, as a double; null when missing or unparseable."""
    raw = F.try_element_at(_c(attributes), F.lit(PRICE_KEY))
    s = strip_quotes(raw)
    num = F.when(s.rlike(_DECIMAL), s.cast("double"))
    return F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).cast("double")
