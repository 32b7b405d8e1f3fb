"""Profiling and dashboard jobs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.operators import profiling as PR
from sponsorlab.session import run_dir
from sponsorlab.sources.tables import read_distinct


def _biz(spark, root):
    return read_distinct(spark, root, "businesses")


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most common restaurant categories."""
    return PR.top_categories(_biz(spark, root))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many top categories cover 80% of restaurants."""
    return PR.category_coverage(_biz(spark, root))


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of stars, review counts and their logs."""
    return PR.numeric_histograms(_biz(spark, root))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Restaurants per parsed price level and the missing share."""
    return PR.price_distribution(_biz(spark, root))


def city_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Top cities before and after normalization and the aliases seen."""
    return PR.city_distribution(_biz(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of six restaurant attributes."""
    return PR.correlation_matrix(_biz(spark, root))


def ad_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals, per cuisine and for the most clicked businesses."""
    return PR.ad_kpis(read_distinct(spark, root, "impressions"))


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per campaign and day."""
    return PR.approx_campaign_reach(read_distinct(spark, root, "impressions"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile price per campaign."""
    return PR.approx_price_quantiles(read_distinct(spark, root, "win_notices"))


def _measures(section: str, rows: DataFrame) -> DataFrame:
    """Every number of a section as a row of its own, named by the texts beside it."""
    named = [F.col(c) for c, kind in rows.dtypes if kind == "string"]
    numbers = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
               for c, kind in rows.dtypes if kind != "string"]
    return rows.select(F.lit(section).alias("section"), F.concat_ws(" / ", *named).alias("item"),
                       F.inline(F.array(*numbers))).filter("value is not null")


def eda_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory profile of the restaurant tables in one long table of ``section, item,
    measure, value``: category ranks and coverage, histograms, price levels, city
    spellings, correlations, and the sizes of the review and user tables. Each section is
    also written as a table."""
    biz = _biz(spark, root)
    out = run_dir(spark, "eda_profile")
    sections = {
        "top_categories": PR.top_categories(biz), "category_coverage": PR.category_coverage(biz),
        "numeric_histograms": PR.numeric_histograms(biz).withColumn("bin", F.format_string("bin %d", "bin")),
        "price_distribution": PR.price_distribution(biz), "city_distribution": PR.city_distribution(biz),
        "correlation_matrix": PR.correlation_matrix(biz)}
    for table in ("reviews", "users"):
        sections[table] = read_distinct(spark, root, table).agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for name, rows in sections.items():
        rows.write.parquet(os.path.join(out, name))
        parts.append(_measures(name, spark.read.parquet(os.path.join(out, name))))
    return reduce(DataFrame.unionByName, parts)
