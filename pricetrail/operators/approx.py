"""Approximate reports: cheaper distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles the
Greenwald-Khanna sketch behind `percentile_approx`; both aggregate partially
on the map side. Heavy sellers come from the frequent-items sketch behind
`approx_top_k`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators import reports

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> F.Column:
    return F.approx_count_distinct(col, DISTINCT_RSD).cast("double")


def approx_distinct_items_by_category(history: DataFrame) -> DataFrame:
    return history.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("promotions"),
        approx_distinct("item_id").alias("distinct_items_estimate"),
    )


def approx_discount_quantiles(history: DataFrame) -> DataFrame:
    q = F.percentile_approx("discount_percent", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (
        history.where(F.col("discount_percent").isNotNull())
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "category_name",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_validate_recent(history: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    return reports.validate_recent(history, as_of, hours, distinct=approx_distinct)


def heavy_hitters(values: DataFrame, min_share: float, tracked: int) -> DataFrame:
    """Values whose estimated share of the non-null rows is at least `min_share`.

    `values` has one string column named `value`. The sketch tracks so many values
    in one pass and misses a true count by at most 3.5 / `tracked` of all rows.
    """
    most = int(1 / min_share) + 1  # no more values can have such a share
    found = values.where(F.col("value").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top")
    )
    return (
        found.select("n", F.inline("top").alias("value", "estimate"))
        .where(F.col("estimate") >= F.lit(min_share) * F.col("n"))
        .select("value", F.col("estimate").cast("double").alias("estimate"))
    )


def approx_top_sellers(
    current: DataFrame, report_share: float = 0.0075, tracked: int = 100_000
) -> DataFrame:
    """Sellers holding a large share of current promotions, in one bounded-memory pass.

    Sellers are reported from `report_share` of N upward, so every seller holding
    1% or more is kept and none holding less than 0.5% is.
    """
    sellers = current.select(F.col("seller").alias("value"))
    hh = heavy_hitters(sellers, report_share, tracked)
    return hh.select(F.col("value").alias("seller"), F.col("estimate").alias("promotions_estimate"))
