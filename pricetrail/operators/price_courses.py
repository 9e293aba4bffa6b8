"""Questions about how an item's price moved: earlier prices, lasting shifts and sham discounts.

They start from sightings or from the spells of `prices.price_timeline`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.columns import utc_date
from pricetrail.session import ship_package

DAYS_BEFORE = (1, 7, 30)


def price_as_of(offers: DataFrame, seen: DataFrame, days_before: tuple[int, ...] = DAYS_BEFORE) -> DataFrame:
    """Each offer with its item's price so many days (of 24 hours) before it was collected.

    That is the price of the item's latest sighting up to then; the lowest one counts if there were several
    at that instant. Questions and sightings meet within an item's UTC day. Only
    each day's last price is carried on to later days, so an item with very many
    sightings is spread over its days.
    """
    instants = seen.groupBy("item_id", F.col("collected_at").alias("at")).agg(F.min("price").alias("known"))
    asked = offers.select("item_id", "collected_at").distinct()
    asks = [asked.select("*", F.lit(d).alias("before"), (F.col("collected_at") - F.expr(f"INTERVAL {24 * d} HOURS")).alias("at")) for d in days_before]
    events = instants
    for ask in asks:
        events = events.unionByName(ask, allowMissingColumns=True)
    events = events.withColumn("day", utc_date("at"))

    # A sighting at the very instant asked for counts: sightings (without `before`) come first.
    so_far = Window.partitionBy("item_id", "day").orderBy("at", F.col("before").asc_nulls_first())
    answers = events.withColumn("same_day", F.last("known", ignorenulls=True).over(so_far)).filter("before IS NOT NULL")
    days = events.groupBy("item_id", "day").agg(F.max_by("known", F.when(F.col("known").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("item_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("day_before"))
    answers = answers.join(days, ["item_id", "day"]).withColumn("price_then", F.coalesce("same_day", "day_before"))

    columns = [F.max(F.when(F.col("before") == d, F.col("price_then"))).alias(f"price_{d}d") for d in days_before]
    found = answers.groupBy("item_id", "collected_at").agg(*columns)
    return offers.select("execution_id", "dedupe_key", "item_id", "collected_at", "price").join(
        found, ["item_id", "collected_at"]
    ).select("execution_id", "dedupe_key", "item_id", "collected_at", "price", *(f"price_{d}d" for d in days_before))


def raised_before_discount(timeline: DataFrame) -> DataFrame:
    """Discounts to no less than the price before the item was raised.

    Spells of an item rise, one or more times, from a base, and then fall: to at least the base price.
    The base is the item's first spell or follows a fall, so the whole rise counts.
    """
    spells = Window.partitionBy("item_id").orderBy("valid_from")
    last = F.lag(F.struct("price", "valid_from")).over(spells)
    marked = timeline.select("item_id", "valid_from", "valid_to", "price", last.alias("last"))
    marked = marked.withColumn("raised", F.coalesce(F.col("price") > F.col("last.price"), F.lit(False)))
    base = F.when(~F.col("raised"), F.struct("price", F.col("valid_to").alias("left_at")))
    marked = marked.select(
        "*",
        F.last(base, ignorenulls=True).over(spells.rowsBetween(Window.unboundedPreceding, -1)).alias("base"),
        F.lag("raised").over(spells).alias("after_raise"),
    )
    return marked.filter(F.col("after_raise") & ~F.col("raised") & (F.col("price") >= F.col("base.price"))).select(
        "item_id",
        F.col("base.left_at").alias("raised_at"),
        F.col("last.valid_from").alias("peaked_at"),
        F.col("valid_from").alias("discounted_at"),
        F.col("base.price").alias("base_price"),
        F.col("last.price").alias("raised_price"),
        F.col("price").alias("discount_price"),
    )


def lower_median(values: np.ndarray) -> int:
    return int(np.sort(values)[(len(values) - 1) // 2])


def split_levels(prices: list[int], shortest: int) -> list[int]:
    """Where each part of a price course begins, when it is cut into parts of steady prices.

    A part costs the distances of its prices from their median, plus a quarter of the median of all
    prices. Of the cheapest cuts, the one with the fewest parts is taken, then the
    one whose first differing part begins earliest. Parts have `shortest` prices or more, unless all are one part.

    A part's median is the level with the least distances, so it is enough to try
    every price that occurs as the level: time and memory grow with days times prices.
    """
    n = len(prices)
    if n < 2 * shortest:
        return [0]
    number = object if max(map(abs, prices)) * 8 * (n + 1) ** 2 >= 1 << 62 else np.int64
    x = np.array(prices, number)
    count = n + 1  # costs are kept times this, so that the number of parts settles ties
    distance = np.abs(x[:, None] - np.unique(x)[None]) * (4 * count)
    part = lower_median(x) * count + 1
    never = distance.sum() + part * count
    best = np.full(n + 1, never, number)  # from each day on, if a part begins there
    best[n] = 0
    running = np.zeros((n + 1, distance.shape[1]), number)  # the same within a part that is long enough
    for i in range(n - 1, -1, -1):
        if i + shortest <= n:
            best[i] = part + (distance[i : i + shortest].sum(axis=0) + running[i + shortest]).min()
        running[i] = np.minimum(best[i], distance[i] + running[i + 1])
    starts, i = [], 0
    while i < n:
        starts.append(i)
        upto = np.cumsum(distance[i:], axis=0).min(axis=1) + part + best[i + 1 :]
        i += shortest + int(np.flatnonzero(upto[shortest - 1 :] == best[i])[0])
    return starts


def price_level_shifts(seen: DataFrame, shortest: int = 7) -> DataFrame:
    """When an item's usual price moved for good: the days on which a new level begins.

    An item's lowest price of each UTC day counts. Its days with sightings are split into parts as
    `split_levels` says, so a promotion of less than half of `shortest` days shifts nothing. A part's level is the
    lower median of its prices. A task holds one item's days at a time, not its sightings.
    """
    ship_package(seen.sparkSession)
    daily = seen.groupBy("item_id", utc_date("collected_at").alias("day")).agg(F.min("price").alias("price"))
    cents = (F.col("price") * 100).cast("decimal(20,0)").cast("long").alias("cents")
    courses = daily.select("item_id", F.struct("day", cents).alias("at")).groupBy("item_id").agg(
        F.count("*").alias("days"), F.min("at.cents").alias("low"), F.max("at.cents").alias("high"), F.array_sort(F.collect_list("at")).alias("course")
    )
    courses = courses.filter((F.col("days") >= 2 * shortest) & (F.col("low") < F.col("high")))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"item_id": [], "shift_day": [], "old_level": [], "new_level": []}
            for item, course in zip(batch.column(0).to_pylist(), batch.column(1)):
                days, prices = (course.values.field(i) for i in (0, 1))
                prices = prices.to_pylist()
                starts = split_levels(prices, shortest)
                levels = [lower_median(np.array(prices[a:b])) for a, b in zip(starts, starts[1:] + [None])]
                out["item_id"] += [item] * (len(starts) - 1)
                out["shift_day"] += [days[i].as_py() for i in starts[1:]]
                out["old_level"] += levels[:-1]
                out["new_level"] += levels[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.string(), pa.date32(), pa.int64(), pa.int64()))], names=list(out)
            )

    found = courses.select("item_id", "course").mapInArrow(shifts, "item_id string, shift_day date, old_level long, new_level long")
    money = [(F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(c) for c in ("old_level", "new_level")]
    return found.select("item_id", "shift_day", *money)
