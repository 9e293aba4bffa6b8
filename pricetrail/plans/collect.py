"""The collection job: captured pages of many runs to promotions, merged into the history.

Stages (each a DataFrame transformation):

1. cards from fetched pages (the only Python step), then offers, in one scan of the HTML
2. run settings from requests and captures; requested pages only
3. the pages each run visits, and deduplication within the run
4. real promotions; per-run summaries
5. merge of persisted runs, in merge order, into a new history

HTML is read once, by the card splitter, and joined with nothing: wall markers
are looked for in the same scan, and pages that no run asked for, and copies of a
page landed twice, are removed afterwards from the small page and card rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas, site
from pricetrail.operators import cards as K
from pricetrail.operators import merge as M
from pricetrail.operators import runs as R
from pricetrail.operators.common import broadcast_if_small
from pricetrail.session import new_output_path
from pricetrail.site import DEFAULT_SELECTORS, CardSelectors

CARD_ORDER = ["source_idx", "page", "card_pos"]
PAGE_FACTS = ["capture_id", "execution_id", "source", "source_idx", "page", "status_code", "collected_at", "has_marker"]


def feed_sources(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """Every feed URL seen in the captures or listed by a request."""
    listed = requests.select(F.explode("sources").alias("source"))
    return captures.select("source").unionByName(listed)


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Expensive inputs (parsed HTML, contract-checked landed rows) are computed
    once; every later stage, size check and task retry reads the written table
    instead of recomputing it, and a lost executor cannot force a recomputation.
    """
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Collection:
    """All stages of the collection job over a set of captured runs, built once and reused."""

    def __init__(
        self,
        captures: DataFrame,
        requests: DataFrame,
        categories: DataFrame,
        selectors: CardSelectors = DEFAULT_SELECTORS,
        markers=site.WALL_MARKERS,
        materialize: bool = True,
    ):
        self.captures = captures
        self.requests = requests
        settings = R.resolve_run_settings(requests, captures)
        # One row per run, read by several joins and size checks: compute it once.
        self.settings = settings.checkpoint() if materialize else settings
        tagged = R.with_origin(captures)
        marked = tagged.withColumn("has_marker", R.wall_marker_found(markers)).drop("final_url")
        parts = K.split_pages(marked, selectors, K.scan_splits(captures))
        #: The requested pages' own rows (no `card_pos`) and their cards.
        self.parts = R.requested_captures(R.drop_copies(parts, tagged), self.settings)
        self.source_categories = K.resolve_categories(feed_sources(captures, requests), categories)
        is_page = F.col("card_pos").isNull()
        found = K.offer_columns(self.parts, self.source_categories).where(is_page | K.is_offer())
        if materialize:
            found = write_table(captures.sparkSession, found.select(*K.OFFER_OUTPUT, "status_code", "has_marker"), "pages_and_offers")
        self.facts = found.where(is_page).select(PAGE_FACTS)
        self.offers = found.where(~is_page).select(K.OFFER_OUTPUT)

    @property
    def cards(self) -> DataFrame:
        return self.parts.where(F.col("card_pos").isNotNull()).select(schemas.CARDS.fieldNames())

    @cached_property
    def visited(self) -> DataFrame:
        return R.cut_pagination(self.facts, self.offers)

    @cached_property
    def kept(self) -> DataFrame:
        return R.dedupe_within_run(self.offers, self.visited)

    @cached_property
    def promotions(self) -> DataFrame:
        return R.keep_real_promotions(self.kept)

    @cached_property
    def walls(self) -> DataFrame:
        return R.flag_walled_pages(self.visited, self.facts, self.offers)

    def page_yield(self) -> DataFrame:
        return R.page_yield(self.visited, self.offers, self.kept)

    @cached_property
    def _persisted_runs(self) -> DataFrame:
        runs = self.settings.where(F.col("persist") & F.col("effective_merge_at").isNotNull()).select(
            "execution_id", F.col("effective_merge_at").alias("merge_at")
        )
        return broadcast_if_small(runs)

    def persisted_promotions(self) -> DataFrame:
        """Promotions of runs that persist, with the run's merge time."""
        return self.promotions.join(self._persisted_runs, "execution_id")

    def run_batches(self) -> DataFrame:
        """Each persisted run's promotions, one row per key (latest, then first card), with merge time."""
        promos = self.persisted_promotions()
        reduced = M.latest_per_key(promos.select(*schemas.OFFER_COLUMNS, *CARD_ORDER, "merge_at"), CARD_ORDER)
        return reduced.select(*schemas.OFFER_COLUMNS, "merge_at")

    def summaries(self, history: DataFrame) -> DataFrame:
        """One summary per captured run: counts, merge counts, persistence and wall flag."""
        runs = self.captures.select("execution_id").distinct()
        collected = self.kept.groupBy("execution_id").agg(F.count(F.lit(1)).alias("collected"))
        promos = self.promotions.groupBy("execution_id").agg(F.count(F.lit(1)).alias("promotions"))
        walled = self.walls.groupBy("execution_id").agg(F.bool_or("walled").alias("walled"))
        merged = M.merge_counts(
            self.persisted_promotions().select("execution_id", "merge_at", "dedupe_key"), history
        ).select("execution_id", "duplicates", "rows_written")
        persist = self.settings.select("execution_id", "persist")
        j = (
            runs.join(collected, "execution_id", "left")
            .join(promos, "execution_id", "left")
            .join(walled, "execution_id", "left")
            .join(persist, "execution_id", "left")
            .join(merged, "execution_id", "left")
        )
        collected_c = F.coalesce("collected", F.lit(0)).cast("bigint")
        promos_c = F.coalesce("promotions", F.lit(0)).cast("bigint")
        persisted = F.coalesce(F.col("persist"), F.lit(False)) & (promos_c > 0)
        return j.select(
            "execution_id",
            collected_c.alias("collected"),
            promos_c.alias("promotions"),
            (collected_c - promos_c).alias("filtered_out"),
            F.when(persisted, promos_c - F.coalesce("duplicates", F.lit(0))).cast("bigint").alias("inserted"),
            F.when(persisted, F.coalesce("duplicates", F.lit(0))).cast("bigint").alias("duplicates"),
            persisted.alias("persisted"),
            F.coalesce("walled", F.lit(False)).alias("walled"),
            F.when(persisted, F.coalesce("rows_written", F.lit(0))).cast("bigint").alias("rows_written"),
        )

    def merged_history(self, history: DataFrame) -> DataFrame:
        return M.replay(history, self.run_batches())

    def dry_run_samples(self, limit: int = 5) -> DataFrame:
        """First `limit` promotions of each dry run, in collection order, with its counts."""
        from pyspark.sql import Window

        dry = self.settings.where(~F.col("persist")).select("execution_id")
        promos = self.promotions.join(broadcast_if_small(dry), "execution_id")
        w = Window.partitionBy("execution_id").orderBy(*CARD_ORDER)
        ranked = promos.withColumn("sample_pos", F.row_number().over(w).cast("int")).where(
            F.col("sample_pos") <= limit
        )
        collected = self.kept.join(broadcast_if_small(dry), "execution_id").groupBy("execution_id").agg(
            F.count(F.lit(1)).alias("collected")
        )
        counts = self.promotions.join(broadcast_if_small(dry), "execution_id").groupBy("execution_id").agg(
            F.count(F.lit(1)).alias("promotions")
        )
        j = ranked.join(collected, "execution_id").join(counts, "execution_id")
        return j.select(
            "execution_id",
            "sample_pos",
            "item_id",
            "title",
            "price",
            "original_price",
            "discount_percent",
            "dedupe_key",
            F.col("collected").cast("bigint").alias("collected"),
            F.col("promotions").cast("bigint").alias("promotions"),
            (F.col("collected") - F.col("promotions")).cast("bigint").alias("filtered_out"),
        )


class PipelineResult:
    """What one collection job returns: promotions, run summaries, the new history, a sample."""

    def __init__(self, promotions: DataFrame, summaries: DataFrame, history: DataFrame | None, sample: DataFrame):
        self.promotions = promotions
        self.summaries = summaries
        self.history = history
        self.sample = sample


def run_pipeline(
    captures: DataFrame,
    requests: DataFrame,
    categories: DataFrame,
    history: DataFrame,
    history_path: str | None = None,
    persist: bool = True,
    limit: int = 5,
) -> PipelineResult:
    """Run the collection job over captured runs.

    With `persist`, persisted runs are merged run by run into `history` and the
    new history is written to `history_path` (a fresh folder) and read back.
    Without it nothing is merged or written: the result is a dry run. The
    sample holds each run's first `limit` promotions in collection order.
    """
    from pyspark.sql import Window

    from pricetrail.sources.history_store import write_and_reload

    col = Collection(captures, requests, categories)
    w = Window.partitionBy("execution_id").orderBy(*CARD_ORDER)
    sample = col.promotions.withColumn("sample_pos", F.row_number().over(w)).where(F.col("sample_pos") <= limit)
    new_history = None
    if persist:
        if history_path is None:
            history_path = new_output_path(captures.sparkSession, "history")
        new_history = write_and_reload(captures.sparkSession, col.merged_history(history), history_path)
    summaries = col.summaries(history)
    if not persist:
        unknown = {c: F.lit(None).cast("bigint") for c in ("inserted", "duplicates", "rows_written")}
        summaries = summaries.withColumns({**unknown, "persisted": F.lit(False)})
    return PipelineResult(col.promotions, summaries, new_history, sample)
