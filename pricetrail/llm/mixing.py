"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """A simple document quality between 0.1 and 1: how much of the text is not markup symbols."""
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.nullif(F.length(text), F.lit(0))
    return F.greatest(F.coalesce(plain, F.lit(1.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: DataFrame, source_col: str, max_epochs: int) -> DataFrame:
    """Share out the total size by weight; no source gets more than `max_epochs` times its size.

    What a full source cannot take is shared again among the others by weight. All
    targets are then `min(max_epochs * size, level * weight)` for one common level,
    which rises until no further source fills up. Each step aggregates over the
    sources and fetches three numbers.
    """
    table = sizes.join(weights, sizes[source_col].eqNullSafe(weights[source_col]), "left").select(
        sizes[source_col], "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")
    )
    table = settle(table, "source_sizes")
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        total, taken, weight = table.agg(
            F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            break
        risen = ((total or 0) - (taken or 0)) / weight
        if risen <= level:
            break
        level = risen
    return table.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    quality: Column | None = None,
    max_epochs: int = 3,
    seed: int = 7,
    buckets: int = 4096,
) -> DataFrame:
    """How often each document goes into a mix whose sources weigh as `weights` says.

    `weights` has the source column and `weight`; a source it lacks weighs nothing.
    `size` defaults to the number of words of `text`, `quality` (above 0) to the
    share of its characters that are not markup symbols. Returns one row per input
    row: the id, source, `size`, `source_size`, `target`, and `times`.

    A source gives all its documents as many complete times as its target holds.
    The rest is drawn without replacement: a document's key is `u ^ (1 / quality)`
    for a number `u` fixed by its id and the seed, documents are taken from the
    largest key down, and one is taken when at least half of it fits. So each
    source misses its target by at most half a document, and reruns agree.

    A null source is a source of its own; a null text has size 0. Rows that repeat
    an id share a key and are taken in order of size. An empty input gives an
    empty result. Other columns are ignored.

    Running totals need no sort of a whole source: keys fall into `buckets` ranges
    whose sums tell which one range holds the end of the budget, and only that
    range is sorted.
    """
    size = word_count(F.col("text")) if size is None else size
    quality = plain_share(F.col("text")) if quality is None else quality
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(
        F.col(id_col), F.col(source_col), size.alias("size"), F.pow(u, F.lit(1.0) / quality).alias("key")
    ).withColumn("bucket", F.floor((1 - F.col("key")) * buckets))
    rows = settle(rows, "mixing_keys")

    ranges = settle(rows.groupBy(source_col, "bucket").agg(F.sum("size").alias("range_size")), "mixing_ranges")
    sizes = ranges.groupBy(source_col).agg(F.sum("range_size").alias("source_size"))
    plan = source_targets(sizes, weights, source_col, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) + 1e-12), F.lit(0))
    plan = settle(
        plan.withColumn("epochs", epochs)
        .withColumn("rest", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
        .withColumnRenamed(source_col, "of_source"),
        "mixing_targets",
    )

    up_to = Window.partitionBy(source_col).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranges.withColumn("before", F.coalesce(F.sum("range_size").over(up_to), F.lit(0)))
        .join(plan, F.col(source_col).eqNullSafe(F.col("of_source")))
        .filter("before <= rest")
        .groupBy("of_source")
        .agg(F.max(F.struct("bucket", "before")).alias("last"))
        .select(F.col("of_source").alias("end_source"), "last.*")
        .withColumnRenamed("bucket", "end_bucket")
    )
    plan = settle(
        plan.join(ends, F.col("of_source").eqNullSafe(F.col("end_source")), "left").drop("end_source"), "mixing_plan"
    )

    placed = rows.join(plan, F.col(source_col).eqNullSafe(F.col("of_source")))
    within = (
        Window.partitionBy(source_col)
        .orderBy(F.desc("key"), id_col, "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_end = placed.filter("bucket = end_bucket").withColumn(
        "drawn", F.col("before") + F.sum("size").over(within) - F.col("size") / 2 <= F.col("rest")
    )
    others = placed.filter("bucket <> end_bucket").withColumn("drawn", F.col("bucket") < F.col("end_bucket"))
    drawn = (F.col("drawn") & (F.col("rest") > 0)).cast("long")
    return at_end.unionByName(others).select(
        id_col, source_col, "size", "source_size", "target", (F.col("epochs") + drawn).alias("times")
    )
