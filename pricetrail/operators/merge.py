"""Merging offer batches into the price history, keyed by `dedupe_key`.

The history holds one row per (item, price) key with first and last sighting.
A batch inserts keys it does not find and, for keys it finds, refreshes only
`last_seen_at` and `promotion_type`; nothing else changes and nothing is deleted.

Merging many batches one after another equals one set-based pass: per key, the
first batch in merge order supplies an inserted row's columns and `inserted_at`,
and the last batch supplies `last_seen_at` and `promotion_type`. `replay` does
exactly that with one aggregation by key, so the history is scanned once
whatever the number of batches. Merge order is (merge_at, execution_id); the
two always travel together as a struct so ties never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.columns import utc_date
from pricetrail.operators.common import broadcast_if_small, neg_micros
from pricetrail.session import BROADCAST_MAX_ROWS
from pricetrail.sources.history_store import history_columns


def merge_order(batches: DataFrame | None = None) -> F.Column:
    """Position in merge order: merge time, then execution_id, then `batch_kind` where `batches` has it."""
    kind = ["batch_kind"] if batches is not None and "batch_kind" in batches.columns else []
    return F.struct("merge_at", "execution_id", *kind)


# Columns compared, in stored order, to break ties between rows of one key and time.
TIE_COLUMNS = [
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
]


def latest_per_key(batch: DataFrame, extra_tie_columns: list[str] | None = None) -> DataFrame:
    """One row per (execution_id, dedupe_key): the latest `collected_at`.

    Ties go to the row whose remaining columns are smallest in stored order
    (nulls first); exact repeats collapse. Done as a grouped `min` over a struct
    ordered (-time, columns...), which aggregates partially on the map side, so
    one key repeated many times in one batch never gathers in a single task.
    Any `extra_tie_columns` are compared first after the time (e.g. card position).
    """
    ties = (extra_tie_columns or []) + TIE_COLUMNS
    keep = [c for c in batch.columns if c not in ("execution_id", "dedupe_key")]
    order_fields = [neg_micros("collected_at").alias("_t")] + [F.col(c) for c in ties]
    payload = [F.col(c) for c in keep if c not in ties and c != "collected_at"]
    best = F.min(F.struct(*order_fields, F.col("collected_at"), *payload)).alias("_best")
    grouped = batch.groupBy("execution_id", "dedupe_key").agg(best)
    out = grouped.select(
        "execution_id", "dedupe_key", *[F.col(f"_best.{c}").alias(c) for c in keep]
    )
    return out.select(batch.columns)


def count_existing(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch: all its rows, and those whose key is in `history` (rows, not keys)."""
    per_key = batch.groupBy("execution_id", "dedupe_key").agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.select("dedupe_key").distinct()
    found = history_keys_among(history, keys).withColumn("_hit", F.lit(True))
    flagged = per_key.join(broadcast_if_small(found), "dedupe_key", "left")
    return flagged.groupBy("execution_id").agg(
        F.sum("_n").cast("bigint").alias("batch_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("existing_rows"),
    )


def history_keys_among(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct history keys that also appear in `keys` (a semi join, key column only)."""
    return history.select("dedupe_key").join(broadcast_if_small(keys), "dedupe_key", "left_semi").distinct()


def merge_counts(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch, the counts a run-by-run merge reports.

    `rows` holds one row per batch row (repeats included) with `execution_id`,
    `merge_at` and `dedupe_key`. A row is a duplicate when its key is in the
    history or in a batch earlier in merge order. `rows_written` counts the
    distinct keys the batch adds.
    """
    per_key = rows.groupBy("execution_id", "merge_at", "dedupe_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # A key in most batches is reduced before the shuffle; the join back can be split.
    keyed = per_key.join(per_key.groupBy("dedupe_key").agg(F.min(merge_order()).alias("_first")), "dedupe_key")
    found = history_keys_among(history, per_key.select("dedupe_key").distinct()).withColumn(
        "_hit", F.lit(True)
    )
    flagged = keyed.join(broadcast_if_small(found), "dedupe_key", "left").withColumn(
        "_hit", F.coalesce("_hit", F.lit(False))
    )
    dup = F.col("_hit") | (merge_order() > F.col("_first"))
    written = ~F.col("_hit") & (merge_order() == F.col("_first"))
    return flagged.groupBy("execution_id").agg(
        F.sum("_n").cast("bigint").alias("batch_rows"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count(F.when(written, F.lit(1))).cast("bigint").alias("rows_written"),
    )


def key_contributions(batches: DataFrame) -> DataFrame:
    """Per key: the first batch's full row (and time) and the last batch's badge and time.

    `batches` holds the 17 offer columns plus `merge_at`, one row per
    (execution_id, dedupe_key). An optional `batch_kind` column orders batches
    that share merge time and execution_id.
    """
    order = merge_order(batches)
    first_row = F.struct(*[F.col(c) for c in schemas.OFFER_COLUMNS], F.col("merge_at"))
    last_row = F.struct(F.col("promotion_type"), F.col("merge_at"))
    return batches.groupBy("dedupe_key").agg(
        F.min_by(first_row, order).alias("_first"),
        F.max_by(last_row, order).alias("_last"),
    )


def _inserted_rows(contrib: DataFrame) -> DataFrame:
    cols = [
        F.col(f"_first.{c}").alias(c) for c in schemas.OFFER_COLUMNS if c != "promotion_type"
    ]
    rows = contrib.select(
        *cols,
        F.col("_last.promotion_type").alias("promotion_type"),
        F.col("_first.merge_at").alias("inserted_at"),
        F.col("_last.merge_at").alias("last_seen_at"),
    )
    return history_columns(rows.withColumn("collected_date", utc_date("collected_at")))


def _refreshed(history: DataFrame, seen_at: F.Column, badge: F.Column, matched: F.Column) -> DataFrame:
    out = history.withColumn(
        "last_seen_at", F.when(matched, seen_at).otherwise(F.col("last_seen_at"))
    ).withColumn("promotion_type", F.when(matched, badge).otherwise(F.col("promotion_type")))
    return history_columns(out)


def replay(history: DataFrame, batches: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Merge all `batches` into `history` at once, equal to merging them one by one.

    The per-key contributions are checkpointed (written to the shared
    checkpoint folder), so the size check and the merge read them once.
    """
    return apply_contributions(history, key_contributions(batches).checkpoint(), broadcast_max_rows)


def apply_contributions(history: DataFrame, contrib: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The history after a merge, from what `key_contributions` found (a table cheap to read twice).

    When the batches touch few keys, the key table is broadcast and the history is
    only scanned: a map-side left join refreshes
    matched rows and a key-only semi join finds which keys are new. Otherwise a
    full outer join on `dedupe_key` does both in one shuffle.
    """
    n_keys = contrib.limit(broadcast_max_rows + 1).count()
    if n_keys <= broadcast_max_rows:
        upd = contrib.select(
            "dedupe_key",
            F.col("_last.merge_at").alias("_seen"),
            F.col("_last.promotion_type").alias("_badge"),
            F.lit(True).alias("_m"),
        )
        refreshed = _refreshed(
            history.join(F.broadcast(upd), "dedupe_key", "left"),
            F.col("_seen"),
            F.col("_badge"),
            F.col("_m").isNotNull(),
        )
        matched = history.select("dedupe_key").join(
            F.broadcast(upd.select("dedupe_key")), "dedupe_key", "left_semi"
        ).distinct()
        new = contrib.join(F.broadcast(matched), "dedupe_key", "left_anti")
        return refreshed.unionByName(_inserted_rows(new))

    h = history.withColumn("_h", F.lit(True))
    joined = h.join(contrib, "dedupe_key", "full_outer")
    old = joined.where(F.col("_h").isNotNull())
    refreshed = _refreshed(
        old, F.col("_last.merge_at"), F.col("_last.promotion_type"), F.col("_last").isNotNull()
    )
    new = joined.where(F.col("_h").isNull()).select("dedupe_key", "_first", "_last")
    return refreshed.unionByName(_inserted_rows(new))


def merge_history(history: DataFrame, batch: DataFrame, merged_at) -> DataFrame:
    """Upsert one batch (already one row per key) at time `merged_at`."""
    b = batch.withColumn("merge_at", F.lit(merged_at).cast("timestamp"))
    return replay(history, b)


def merge_recent_window(history: DataFrame, batches: DataFrame, window_days: int = 30) -> DataFrame:
    """Replay where a batch key only matches history rows dated within the window.

    A batch merged at time m matches rows (given or inserted by earlier batches)
    whose `collected_date` is on or after date(m) - window_days. A key with no
    row in the window is inserted again, and older rows stay as they are.

    Cut-offs grow with merge order, so a row that falls out of one batch's window
    is out of every later one. Per key, a fold over the times and dates of its
    batches decides which of them insert; offer rows are joined back afterwards.
    History rows dated before the earliest cut-off are never joined; they pass
    through, and on a history written by `write_history` the filter prunes their
    partitions.
    """
    offers = batches.withColumnRenamed("promotion_type", "_badge")
    seen = batches.select(
        "dedupe_key",
        "merge_at",
        "execution_id",
        F.date_sub(utc_date("merge_at"), window_days).alias("cut"),
        utc_date("collected_at").alias("day"),
        "promotion_type",
    ).checkpoint()
    min_cut = seen.agg(F.min("cut")).first()[0]
    if min_cut is None:
        return history_columns(history)
    recent = history.where(F.col("collected_date") >= F.lit(min_cut))
    older = history.where(~(F.col("collected_date") >= F.lit(min_cut)) | F.col("collected_date").isNull())

    keys = broadcast_if_small(seen.select("dedupe_key").distinct())
    known = recent.select("dedupe_key", F.col("collected_date").alias("day")).join(keys, "dedupe_key", "left_semi").distinct()
    known = known.checkpoint()
    inserts = _windowed_inserts(seen, known).checkpoint()
    last = _last_match(seen, known.union(inserts.select("dedupe_key", "day")).distinct()).checkpoint()

    new = inserts.join(broadcast_if_small(last), ["dedupe_key", "day"], "left").drop("day")
    rows = offers.join(broadcast_if_small(new), ["dedupe_key", "merge_at", "execution_id"])
    # A late batch may insert a row that is already too old for itself; only later batches refresh it.
    later = F.coalesce(F.struct("_last.merge_at", "_last.execution_id") > merge_order(), F.lit(False))
    inserted = (
        rows.withColumn("promotion_type", F.when(later, F.col("_last.promotion_type")).otherwise(F.col("_badge")))
        .withColumn("inserted_at", F.col("merge_at"))
        .withColumn("last_seen_at", F.when(later, F.col("_last.merge_at")).otherwise(F.col("merge_at")))
        .withColumn("collected_date", utc_date("collected_at"))
    )
    hits = last.withColumnRenamed("day", "collected_date")
    refreshed = _refreshed(
        recent.join(broadcast_if_small(hits), ["dedupe_key", "collected_date"], "left"),
        F.col("_last.merge_at"),
        F.col("_last.promotion_type"),
        F.col("_last").isNotNull(),
    )
    return history_columns(older).unionByName(refreshed).unionByName(history_columns(inserted))


def _windowed_inserts(seen: DataFrame, known: DataFrame) -> DataFrame:
    """The batches that find no row of a key on or after their `cut`, with the `day` of the row that they add.

    `known` holds the days of each key's rows before the merge.
    """
    entry = F.struct("merge_at", "execution_id", "cut", "day")
    per_key = seen.groupBy("dedupe_key").agg(F.array_sort(F.collect_list(entry)).alias("batches"))
    newest = known.groupBy("dedupe_key").agg(F.max("day").alias("newest"))
    start = F.struct(
        F.coalesce("newest", F.lit("0001-01-01").cast("date")).alias("newest"),
        F.array().cast(per_key.schema["batches"].dataType).alias("inserts"),
    )

    def step(state, batch):
        return F.when(
            state["newest"] < batch["cut"],
            F.struct(
                F.greatest(state["newest"], batch["day"]).alias("newest"),
                F.concat(state["inserts"], F.array(batch)).alias("inserts"),
            ),
        ).otherwise(state)

    found = per_key.join(newest, "dedupe_key", "left").select(
        "dedupe_key", F.explode(F.aggregate("batches", start, step)["inserts"]).alias("batch")
    )
    return found.select("dedupe_key", "batch.merge_at", "batch.execution_id", "batch.day")


def _last_match(seen: DataFrame, days: DataFrame) -> DataFrame:
    """For each key and day, the `_last` batch in merge order whose window reaches back to that day."""
    batch = F.struct("merge_at", "execution_id", "promotion_type")
    by_cut = seen.groupBy("dedupe_key", F.col("cut").alias("day")).agg(F.max(batch).alias("_batch"))
    both = by_cut.withColumn("_asked", F.lit(False)).unionByName(days.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("dedupe_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_last", F.max("_batch").over(so_far))
    return found.where(F.col("_asked") & F.col("_last").isNotNull()).select("dedupe_key", "day", "_last")


def compact_history(history: DataFrame) -> DataFrame:
    """One row per key: repair keys written twice by overlapping runs.

    Repeated keys are found from the key column alone; only their rows are
    regrouped, and unique keys pass through untouched, so the bulk of the
    history is never shuffled. For a repeated key the row with the earliest
    `inserted_at` (then smallest execution_id) is kept, with the greatest
    `last_seen_at` and the badge of the row seen last (ties: smallest execution_id).
    """
    repeated = (
        history.groupBy("dedupe_key").count().where(F.col("count") > 1).select("dedupe_key")
    )
    rep = broadcast_if_small(repeated)
    singles = history.join(rep, "dedupe_key", "left_anti")
    dups = history.join(rep, "dedupe_key", "left_semi")
    keep = F.min_by(
        F.struct(*[F.col(c) for c in schemas.HISTORY_COLUMNS]),
        F.struct(F.col("inserted_at"), F.col("execution_id")),
    )
    badge = F.min_by(F.col("promotion_type"), F.struct(neg_micros("last_seen_at"), F.col("execution_id")))
    fixed = dups.groupBy("dedupe_key").agg(
        keep.alias("_k"), F.max("last_seen_at").alias("_ls"), badge.alias("_pt")
    )
    rows = fixed.select(
        *[
            (F.col("_ls") if c == "last_seen_at" else F.col("_pt") if c == "promotion_type" else F.col(f"_k.{c}")).alias(c)
            for c in schemas.HISTORY_COLUMNS
        ]
    ).withColumn("collected_date", utc_date("collected_at"))
    return history_columns(singles).unionByName(history_columns(rows))
