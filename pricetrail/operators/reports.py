"""Reports over the price history and its current state.

The history counts (item, price) rows; the current state holds one row per
item, the one seen last. Averages and rounding are done on exact integers
(hundredths of a percent, cents) so results never depend on summation order.
Every per-item or per-group "best row" is a grouped `min` over an ordering
struct, which aggregates partially before the shuffle: an item holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail import schemas, site
from pricetrail.functions import columns as C
from pricetrail.operators.common import (
    broadcast_if_small,
    max_micros,
    micros_lit,
    neg_micros,
    to_micros,
    utc_date_of_micros,
)

HOUR_MICROS = 3_600_000_000


def _badge_label() -> F.Column:
    return F.coalesce(F.col("promotion_type"), F.lit(site.NO_BADGE_LABEL))


ORDER_COLUMNS = ["last_seen_at", "collected_at", "dedupe_key", "execution_id", "inserted_at"]


def current_promotions(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per item_id: latest last_seen_at, then latest collected_at, smallest
    dedupe_key, smallest execution_id, earliest inserted_at.

    `columns` limits the returned columns (item_id is always kept), so a report
    that needs a few of them shuffles only those and the ordering keys.
    """
    wanted = schemas.HISTORY_COLUMNS if columns is None else [c for c in schemas.HISTORY_COLUMNS if c in columns]
    wanted = [c for c in wanted if c != "item_id"]
    order = [
        neg_micros("last_seen_at").alias("o1"),
        neg_micros("collected_at").alias("o2"),
        F.col("dedupe_key").alias("o3"),
        F.col("execution_id").alias("o4"),
        F.unix_micros("inserted_at").alias("o5"),
    ]
    payload = [c for c in wanted if c not in ORDER_COLUMNS]
    row = F.struct(*[F.col(c) for c in payload] or [F.lit(None).alias("_none")]).alias("row")
    best = history.groupBy("item_id").agg(F.min(F.struct(*order, row)).alias("_b"))
    out = {c: F.col(f"_b.row.{c}") for c in payload}
    out.update(
        {
            "last_seen_at": F.timestamp_micros(-F.col("_b.o1")),
            "collected_at": F.timestamp_micros(-F.col("_b.o2")),
            "dedupe_key": F.col("_b.o3"),
            "execution_id": F.col("_b.o4"),
            "inserted_at": F.timestamp_micros(F.col("_b.o5")),
        }
    )
    keep = ["item_id"] + wanted
    return best.select([F.col("item_id") if c == "item_id" else out[c].alias(c) for c in schemas.HISTORY_COLUMNS if c in keep])


def publish_current(history: DataFrame, name: str = "current_promotions") -> DataFrame:
    """Register the current state as a temporary view and return it."""
    current = current_promotions(history)
    current.createOrReplaceTempView(name)
    return current


def _volume_aggs() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("promotions"),
        F.count_distinct("item_id").alias("distinct_items"),
        C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
        C.max_discount_expr("discount_percent").alias("max_discount_pct"),
    ]


def report_by_category(history: DataFrame) -> DataFrame:
    out = history.groupBy("category_name").agg(*_volume_aggs())
    return out.orderBy(F.desc("promotions"), "category_name")


def report_by_promotion_type(history: DataFrame) -> DataFrame:
    out = history.groupBy(_badge_label().alias("type")).agg(
        F.count(F.lit(1)).alias("promotions"),
        C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
    )
    return out.orderBy(F.desc("promotions"), "type")


def report_category_by_type(history: DataFrame) -> DataFrame:
    out = history.groupBy("category_name", _badge_label().alias("type")).agg(
        F.count(F.lit(1)).alias("promotions")
    )
    return out.orderBy("category_name", F.desc("promotions"), "type")


def report_all_groupings(history: DataFrame) -> DataFrame:
    """Volume and discounts for every combination of category, promotion type and date, in one pass.

    A column that a row doesn't group by is null, which means all.
    """
    rows = history.withColumn("type", _badge_label())
    return rows.cube("category_name", "type", "collected_date").agg(*_volume_aggs()).where(F.col("promotions") > 0)


def top_discounts(current: DataFrame, k: int = 10) -> DataFrame:
    """The k largest current discounts (ties by item_id), as a top-k without a full sort."""
    return (
        current.where(F.col("discount_percent").isNotNull())
        .orderBy(F.desc("discount_percent"), "item_id")
        .limit(k)
        .select(
            "item_id",
            "title",
            "category_name",
            "original_price",
            "price",
            F.col("discount_percent").alias("discount_pct"),
            _badge_label().alias("type"),
        )
    )


def price_ranges(history: DataFrame) -> DataFrame:
    """Per item: distinct prices, least and greatest price."""
    return history.groupBy("item_id").agg(
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def top_price_changes(history: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """Items with more than one price, ranked by (max - min) / max, with the current price."""
    ranges = price_ranges(history).where(F.col("distinct_prices") > 1)
    lo, hi = C.money_cents("min_price"), C.money_cents("max_price")
    spread = C.round_tenths_half_up((hi - lo).cast("decimal(20,0)") * 1000, hi)
    cur = current.select("item_id", "title", "category_name", F.col("price").alias("current_price"))
    joined = ranges.join(cur, "item_id", "inner")
    return (
        joined.withColumn("spread_pct", spread)
        .orderBy(F.desc("spread_pct"), "item_id")
        .limit(k)
        .select("item_id", "title", "category_name", "min_price", "max_price", "current_price", "spread_pct")
    )


def top_sellers(current: DataFrame, k: int = 10) -> DataFrame:
    out = (
        current.where(F.col("seller").isNotNull())
        .groupBy("seller")
        .agg(
            F.count(F.lit(1)).alias("promotions"),
            C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
        )
    )
    return out.orderBy(F.desc("promotions"), "seller").limit(k)


def recent_window(history: DataFrame, as_of_micros: int, hours: int) -> DataFrame:
    """History rows collected at or after as_of - hours (no upper bound).

    The extra filter on `collected_date` lets a date-partitioned history skip
    every partition before the window.
    """
    start = as_of_micros - hours * HOUR_MICROS
    return history.where(F.col("collected_date") >= F.lit(utc_date_of_micros(start))).where(
        F.col("collected_at") >= micros_lit(start)
    )


def _health_aggs(distinct) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("row_count"),
        distinct("item_id").alias("distinct_items"),
        distinct("execution_id").alias("runs"),
        distinct("source").alias("sources"),
        F.count(F.when(F.col("discount_percent") > 0, F.lit(1))).alias("with_discount"),
        C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
        C.local_time(F.min("collected_at")).alias("first_collected"),
        C.local_time(F.max("collected_at")).alias("last_collected"),
    ]


HEALTH_COLUMNS = [
    "queried_at",
    "row_count",
    "distinct_items",
    "runs",
    "sources",
    "with_discount",
    "avg_discount_pct",
    "first_collected",
    "last_collected",
    "healthy",
]


def validate_recent(history: DataFrame, as_of=None, hours: int = 24, distinct=None) -> DataFrame:
    """Exactly one row describing the window [as_of - hours, ...); healthy when every row has a discount.

    `as_of` defaults to the latest collection time in the history.
    """
    as_of_micros = to_micros(as_of) if as_of is not None else max_micros(history, "collected_at")
    distinct = distinct or F.count_distinct
    if as_of_micros is None:
        window = history.where(F.lit(False))
        queried = F.lit(None).cast("timestamp_ntz")
    else:
        window = recent_window(history, as_of_micros, hours)
        queried = C.local_time(micros_lit(as_of_micros))
    out = window.agg(*_health_aggs(distinct))
    return out.select(
        queried.alias("queried_at"),
        "*",
        (F.col("with_discount") == F.col("row_count")).alias("healthy"),
    ).select(HEALTH_COLUMNS)


def daily_collection_health(history: DataFrame) -> DataFrame:
    """The recent-collection check for every Sao Paulo calendar day holding rows."""
    local_date = F.to_date(C.local_time("collected_at"))
    out = history.groupBy(local_date.alias("local_date")).agg(*_health_aggs(F.count_distinct))
    return out.withColumn("healthy", F.col("with_discount") == F.col("row_count")).select(
        "local_date", *HEALTH_COLUMNS[1:]
    ).orderBy("local_date")


def daily_category_report(history: DataFrame) -> DataFrame:
    out = history.groupBy(C.utc_date("collected_at").alias("collected_date"), "category_name").agg(
        F.count(F.lit(1)).alias("promotions"),
        F.count_distinct("item_id").alias("distinct_items"),
        C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
    )
    return out.orderBy("collected_date", "category_name")


def current_by_category(current: DataFrame) -> DataFrame:
    out = current.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("items"),
        C.avg_discount_expr("discount_percent").alias("avg_discount_pct"),
        C.max_discount_expr("discount_percent").alias("max_discount_pct"),
    )
    return out.orderBy(F.desc("items"), "category_name")


def top_discounts_by_category(current: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k largest current discounts; Spark limits each group before the shuffle."""
    w = Window.partitionBy("category_name").orderBy(F.desc("discount_percent"), "item_id")
    ranked = current.where(F.col("discount_percent").isNotNull()).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select(
        "category_name",
        "rank",
        "item_id",
        "title",
        "price",
        "original_price",
        F.col("discount_percent").alias("discount_pct"),
    )


def item_price_summary(history: DataFrame, current: DataFrame) -> DataFrame:
    per = history.groupBy("item_id").agg(
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    cur = current.select("item_id", F.col("price").alias("current_price"))
    return per.join(cur, "item_id", "left")


def cross_category_items(history: DataFrame) -> DataFrame:
    """Items filed under two or more feed categories, with the categories and their names."""
    per_cat = history.groupBy("item_id", "category").agg(
        F.min("category_name").alias("name"), F.count(F.lit(1)).alias("n")
    )
    per_item = per_cat.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("category", "name"))).alias("cats"),
        F.sum("n").alias("rows"),
    )
    return per_item.where(F.size("cats") >= 2).select(
        "item_id",
        F.transform("cats", lambda x: x["category"]).alias("categories"),
        F.transform("cats", lambda x: x["name"]).alias("category_names"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def stale_current_items(current: DataFrame, as_of, hours: int = 72) -> DataFrame:
    """Current items last seen more than `hours` before `as_of`, with whole idle hours."""
    as_of_micros = to_micros(as_of)
    seen = F.unix_micros("last_seen_at")
    idle = F.floor((F.lit(as_of_micros) - seen) / F.lit(HOUR_MICROS))
    return current.where(seen < F.lit(as_of_micros - hours * HOUR_MICROS)).select(
        "item_id", "dedupe_key", "price", "category_name", "last_seen_at", idle.cast("bigint").alias("idle_hours")
    )


def history_key_audit(history: DataFrame) -> DataFrame:
    """One row per history row and rule it breaks; clean rows give none.

    Repeated keys are found from the key column alone and broadcast back when
    few (the usual case), so the audit does not shuffle whole rows.
    """
    repeated = history.groupBy("dedupe_key").count().where(F.col("count") > 1).select(
        "dedupe_key", F.lit(True).alias("_rep")
    )
    h = history.join(broadcast_if_small(repeated), "dedupe_key", "left")
    expected_key = C.dedupe_key(F.col("marketplace"), F.col("item_id"), F.col("price"))
    expected_disc = C.discount_percent("original_price", "price")
    problems = F.array(
        F.when(F.col("_rep"), F.lit("repeated_key")),
        F.when(~F.col("dedupe_key").eqNullSafe(expected_key), F.lit("key_mismatch")),
        F.when(~F.col("discount_percent").eqNullSafe(expected_disc), F.lit("discount_mismatch")),
        F.when(
            F.col("original_price").isNull() | ~(F.col("original_price") > F.col("price")),
            F.lit("not_promotion"),
        ),
        F.when(~F.col("collected_date").eqNullSafe(C.utc_date("collected_at")), F.lit("date_mismatch")),
    )
    found = h.select(
        "dedupe_key", "execution_id", "inserted_at", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    )
    return found


def price_drop_alerts(history: DataFrame, current: DataFrame) -> DataFrame:
    """Current items priced below every other price they were seen at: new lows.

    `drop_pct` is (previous low - current) / previous low * 100, rounded half
    away from zero to one decimal. Items seen at a single price are not listed.
    """
    cur = current.select("item_id", "title", "category_name", F.col("price").alias("current_price"),
                         F.col("dedupe_key").alias("_cur_key"), "last_seen_at")
    others = history.select("item_id", "dedupe_key", "price").join(cur.select("item_id", "_cur_key"), "item_id")
    lows = others.where(F.col("dedupe_key") != F.col("_cur_key")).groupBy("item_id").agg(
        F.min("price").alias("previous_low")
    )
    j = cur.join(lows, "item_id").where(F.col("current_price") < F.col("previous_low"))
    lo, cur_c = C.money_cents("previous_low"), C.money_cents("current_price")
    drop = C.round_tenths_half_up((lo - cur_c).cast("decimal(20,0)") * 1000, lo)
    return j.select(
        "item_id", "title", "category_name", "current_price", "previous_low",
        drop.alias("drop_pct"), "last_seen_at",
    )
