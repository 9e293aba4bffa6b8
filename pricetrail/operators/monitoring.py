"""Watching the collection itself: stretches without good pages, and health by the hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import discount_hundredths, round_tenths_half_up
from pricetrail.session import path_exists

HOUR = "INTERVAL 1 HOUR"


def collection_gaps(pages: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Per source, every stretch of more than `max_gap_hours` without a good page, and why.

    `pages` has `source`, `collected_at`, `status_code`, and whether a page is `good` (shows valid cards)
    or `walled`. Stretches run between a source's good times; its first time and the latest time of all
    sources bound them too. The cause is judged from the times within a stretch, its ends included.
    """
    times = pages.groupBy("source", F.col("collected_at").alias("at")).agg(
        F.bool_or("good").alias("good"),
        F.bool_or("walled").alias("walled"),
        F.bool_or(F.coalesce(F.col("status_code") != 200, F.lit(True))).alias("failed"),
    )
    # Every source is also looked at when the last page of all was collected.
    end = times.agg(F.max("at")).first()[0]
    if end is None:
        end_of_source = times
    else:
        end_of_source = times.groupBy("source").agg(F.max("at").alias("last")).filter(F.col("last") < F.lit(end)).select("source", F.lit(end).alias("at"))
    times = times.unionByName(end_of_source, allowMissingColumns=True)

    in_time = Window.partitionBy("source").orderBy("at")
    is_first = F.row_number().over(in_time) == 1
    times = times.withColumn("mark", F.when(F.col("good") | is_first | (F.col("at") == F.lit(end)), F.col("at")))
    # A time belongs to the stretch that its last mark opened; the first time belongs to the one it opens itself.
    before = F.last("mark", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    times = times.withColumn("started_at", F.coalesce(before, "at"))
    bad = ~F.col("good")
    gaps = times.groupBy("source", "started_at").agg(
        F.max(F.when(F.col("at") > F.col("started_at"), F.col("mark"))).alias("ended_at"),
        F.coalesce(F.bool_or(F.col("good") & (F.col("at") > F.col("started_at"))), F.lit(False)).alias("recovered"),
        F.count_if(bad).alias("failed_times"),
        F.bool_or(bad & F.col("walled")).alias("walled"),
        F.bool_or(bad & F.col("failed")).alias("failed"),
    )
    cause = F.when(F.col("failed_times") == 0, "not_run").when(F.col("walled"), "walled").when(F.col("failed"), "failed").otherwise("empty")
    too_long = F.col("ended_at") > F.col("started_at") + F.expr(f"INTERVAL {max_gap_hours} HOURS")
    return gaps.filter(too_long).select("source", "started_at", "ended_at", "recovered", "failed_times", cause.alias("cause"))


#: Distinct values that hourly summaries keep sketches of, and the sketches' size: a standard error below 1%.
SKETCHED = {"distinct_items": "item_id", "runs": "execution_id", "sources": "source"}
SKETCH_BITS = 14
SUMMARIES = (
    "hour timestamp, row_count long, with_discount long, discounts long, discount_sum decimal(38,0), "
    "distinct_items binary, runs binary, sources binary, upto timestamp"
)


def summarize_hours(rows: DataFrame) -> DataFrame:
    """One summary per UTC hour of collection. Summaries of the same hour can be added up."""
    percent = discount_hundredths("discount_percent")
    return rows.groupBy(F.date_trunc("hour", "collected_at").alias("hour")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("discount_percent") > 0).alias("with_discount"),
        F.count(percent).alias("discounts"),
        F.sum(percent.cast("decimal(28,0)")).alias("discount_sum"),
        *(F.hll_sketch_agg(column, SKETCH_BITS).alias(name) for name, column in SKETCHED.items()),
        F.max("inserted_at").alias("upto"),
    )


def store_new_hours(history: DataFrame, place: str) -> DataFrame:
    """Summarise the history rows that merges added since the last call, append them at `place`, and return all summaries.

    Rows are told by the time of the merge that inserted them, so late rows of an earlier hour are
    counted too: as another summary of that hour.
    """
    spark = history.sparkSession
    if path_exists(spark, place):
        upto = spark.read.schema(SUMMARIES).parquet(place).agg(F.max("upto")).first()[0]
        if upto is not None:
            history = history.filter(F.col("inserted_at") > F.lit(upto))
    summarize_hours(history).write.mode("append").parquet(place)
    return spark.read.schema(SUMMARIES).parquet(place)


def rolling_collection_health(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """The health check of the last `hours` hours, at every full hour, from hourly summaries alone."""
    ends = F.explode(F.sequence(F.col("hour") + F.expr(HOUR), F.col("hour") + F.expr(f"INTERVAL {hours} HOURS"), F.expr(HOUR)))

    def estimate(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double").alias(sketch)

    windows = summaries.withColumn("window_end", ends).groupBy("window_end").agg(
        F.sum("row_count").alias("row_count"),
        *map(estimate, SKETCHED),
        F.sum("with_discount").alias("with_discount"),
        round_tenths_half_up(F.sum("discount_sum"), F.sum("discounts") * 10).alias("avg_discount_pct"),
    )
    return windows.withColumn("healthy", F.col("with_discount") == F.col("row_count"))
