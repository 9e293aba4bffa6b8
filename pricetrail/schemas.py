"""Fixed schemas of every table the library reads or writes.

Schemas are always passed explicitly: nothing is inferred and nothing evolves.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_idx", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

COLLECT_REQUESTS = T.StructType(
    [
        T.StructField("execution_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("persist", T.BooleanType()),
        T.StructField("merge_at", T.TimestampType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("feed_url", T.StringType()),
    ]
)

# The 17 staged fields of an offer, in stored order.
OFFER_COLUMNS = [
    "marketplace",
    "item_id",
    "url",
    "title",
    "price",
    "original_price",
    "discount_percent",
    "seller",
    "image_url",
    "source",
    "currency",
    "category",
    "category_name",
    "promotion_type",
    "dedupe_key",
    "execution_id",
    "collected_at",
]

_OFFER_TYPES = {
    "price": MONEY,
    "original_price": MONEY,
    "discount_percent": T.DoubleType(),
    "collected_at": T.TimestampType(),
}

OFFERS = T.StructType(
    [T.StructField(c, _OFFER_TYPES.get(c, T.StringType())) for c in OFFER_COLUMNS]
)

# Landed JSON rows: money and times stay text until the contract check passes.
STAGED_TEXT = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "discount_percent" else T.StringType())
        for c in OFFER_COLUMNS
    ]
)

HISTORY_COLUMNS = OFFER_COLUMNS + ["inserted_at", "last_seen_at", "collected_date"]

HISTORY = T.StructType(
    list(OFFERS.fields)
    + [
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("last_seen_at", T.TimestampType()),
        T.StructField("collected_date", T.DateType()),
    ]
)

# Required staged columns, in the order the contract check tests them.
REQUIRED_OFFER_COLUMNS = [
    "marketplace",
    "item_id",
    "url",
    "title",
    "price",
    "source",
    "currency",
    "category",
    "category_name",
    "dedupe_key",
    "execution_id",
    "collected_at",
]

CARD_FIELDS = [
    "title",
    "url",
    "price_fraction",
    "price_cents",
    "previous_fraction",
    "previous_cents",
    "seller_text",
    "image_data_src",
    "image_src",
    "highlight",
    "countdown",
]

CARDS = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("execution_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_idx", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CARD_FIELDS]
)

RUN_SUMMARY = T.StructType(
    [
        T.StructField("execution_id", T.StringType()),
        T.StructField("collected", T.LongType()),
        T.StructField("promotions", T.LongType()),
        T.StructField("filtered_out", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("persisted", T.BooleanType()),
        T.StructField("walled", T.BooleanType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
