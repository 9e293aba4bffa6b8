"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

The folder holds `captures`, `collect_requests`, `categories`, `staged_offers`
and `price_history` as Parquet (`<name>.parquet`). Jobs that write (a new
history, run summaries, quarantined batches, JSON batches) write under the
session's shared checkpoint folder, each run to a fresh path, and return what
they wrote read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.operators import approx as A
from pricetrail.operators import cards as K
from pricetrail.operators import landing as L
from pricetrail.operators import merge as M
from pricetrail.operators import monitoring, price_courses, price_outlook
from pricetrail.operators import reports as P
from pricetrail.operators import prices
from pricetrail.operators import runs as R
from pricetrail.operators.common import broadcast_if_small, max_micros
from pricetrail.plans.collect import Collection, write_table
from pricetrail.plans.history_table import HistoryTable
from pricetrail.session import new_output_path, prepare
from pricetrail.sources import history_store, offers_json
from pricetrail.sources.tables import Tables

CARD_KEY_COLUMNS = ["capture_id", "card_pos"]
TOP_DISCOUNT_COLUMNS = ["title", "category_name", "original_price", "price", "discount_percent", "promotion_type"]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def _collection(t: Tables, materialize: bool = True) -> Collection:
    return Collection(t.captures(), t.requests(), t.categories(), materialize=materialize)


# ---- runs and pages -------------------------------------------------------


def resolve_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.resolve_run_settings(t.requests(), t.captures())


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    captures = t.captures()
    return R.scan_pages(captures, R.resolve_run_settings(t.requests(), captures))


def classify_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_fetches(_tables(spark, tables_dir).captures())


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return R.run_reconciliation(t.requests(), t.captures(), t.staged_text())


def resolve_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricetrail.plans.collect import feed_sources

    t = _tables(spark, tables_dir)
    return K.resolve_categories(feed_sources(t.captures(), t.requests()), t.categories())


# ---- cards and offers -----------------------------------------------------


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir), materialize=False)
    return c.cards.select(schemas.CARDS.fieldNames())


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir), materialize=False)
    return K.parsed_cards(c.cards)


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(*CARD_KEY_COLUMNS, "price", "original_price")


def extract_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(*CARD_KEY_COLUMNS, "item_id")


def clean_seller_and_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(*CARD_KEY_COLUMNS, "seller", "image_url")


def label_promotion_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(*CARD_KEY_COLUMNS, "promotion_type")


def keep_valid_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir), materialize=False)
    return K.keep_valid_cards(c.cards).select(*CARD_KEY_COLUMNS, "execution_id", "source_idx", "page")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir), materialize=False)
    return K.keep_valid_cards(c.cards)


def compute_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.compute_discounts(_valid(spark, tables_dir)).select(*CARD_KEY_COLUMNS, "discount_percent")


def add_dedupe_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.add_dedupe_keys(_valid(spark, tables_dir)).select(*CARD_KEY_COLUMNS, "dedupe_key")


def build_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir), materialize=False)
    return c.offers


# ---- pagination, deduplication and walls -----------------------------------


def cut_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collection(_tables(spark, tables_dir)).visited


def dedupe_within_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _collection(_tables(spark, tables_dir)).kept
    return kept.select(*CARD_KEY_COLUMNS, "execution_id", "source_idx", "page", "dedupe_key")


def keep_real_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collection(_tables(spark, tables_dir)).promotions.select(K.OFFER_OUTPUT)


def flag_walled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collection(_tables(spark, tables_dir)).walls


def page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collection(_tables(spark, tables_dir)).page_yield()


def source_page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir))
    return R.source_page_yield(c.visited, c.facts, c.page_yield())


def run_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _collection(_tables(spark, tables_dir))
    classes = R.classify_fetches(c.captures)
    return R.run_fetch_health(c.captures, c.facts, c.visited, classes, c.walls)


def summarize_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _collection(t).summaries(t.history())


def collect_and_merge_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole collection job; writes the promotions, run summaries and the new history."""
    t = _tables(spark, tables_dir)
    c = _collection(t)
    history = t.history()
    c.promotions.write.parquet(new_output_path(spark, "promotions"))
    c.summaries(history).write.parquet(new_output_path(spark, "run_summaries"))
    merged = c.merged_history(history)
    return history_store.write_and_reload(spark, merged, new_output_path(spark, "history"))


def dry_run_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collection(_tables(spark, tables_dir)).dry_run_samples(5)


def write_offers_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each run's promotions as NDJSON and returns the written lines."""
    c = _collection(_tables(spark, tables_dir))
    path = offers_json.write_offers_json(c.promotions, new_output_path(spark, "offers_json"))
    lines = spark.read.text(path).where(F.col("value") != "")
    return lines.select(
        F.get_json_object("value", "$.execution_id").alias("execution_id"),
        F.get_json_object("value", "$.dedupe_key").alias("dedupe_key"),
        F.col("value").alias("line"),
    )


# ---- landed batches and the history merge ----------------------------------


def check_offer_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    checked = L.check_offer_contract(t.staged_text())
    failing = L.with_problem(t.staged_text()).where(F.col("problem").isNotNull())
    failing.write.parquet(new_output_path(spark, "quarantine_rows"))
    return checked


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_quality_report(_tables(spark, tables_dir).staged_text())


def read_offers_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    landing = L.Landing(t.staged_text())
    landing.quarantine(new_output_path(spark, "quarantine"))
    return landing.accepted_rows()


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return M.latest_per_key(L.Landing(t.staged_text()).accepted_rows())


def count_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return M.count_existing(L.Landing(t.staged_text()).accepted_rows(), t.history())


class StagedMerge:
    """Accepted landed batches, reduced per key, with their merge time and position."""

    def __init__(self, t: Tables):
        self.landing = L.Landing(t.staged_text())
        self.accepted = write_table(t.spark, self.landing.accepted_rows(), "accepted_offers")
        self.times = L.batch_merge_times(self.accepted, t.requests())
        self.history = t.history()

    def with_times(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(self.times), "execution_id")

    def batches(self) -> DataFrame:
        return self.with_times(M.latest_per_key(self.accepted))


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the first accepted batch in merge order; writes the result to a new path."""
    t = _tables(spark, tables_dir)
    s = StagedMerge(t)
    first = s.times.orderBy("merge_at", "execution_id").limit(1).select("execution_id")
    batch = s.batches().join(broadcast_if_small(first), "execution_id", "left_semi")
    merged = M.replay(s.history, batch)
    return history_store.write_and_reload(spark, merged, new_output_path(spark, "history"))


def replay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    s = StagedMerge(t)
    merged = M.replay(s.history, s.batches())
    return history_store.write_and_reload(spark, merged, new_output_path(spark, "history"))


def upsert_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: acceptance, counts and merge position; writes history and quarantine."""
    t = _tables(spark, tables_dir)
    s = StagedMerge(t)
    s.landing.quarantine(new_output_path(spark, "quarantine"))
    merged = M.replay(s.history, s.batches())
    history_store.write_history(merged, new_output_path(spark, "history"))
    counts = M.merge_counts(s.with_times(s.accepted).select("execution_id", "merge_at", "dedupe_key"), s.history)
    order = L.merge_positions(s.times).select("execution_id", "merge_order")
    v = s.landing.verdicts
    j = v.join(counts.drop("batch_rows"), "execution_id", "left").join(order, "execution_id", "left")
    acc = F.col("accepted")
    return j.select(
        "execution_id",
        "accepted",
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.when(acc, F.col("duplicates")).cast("bigint").alias("duplicates"),
        F.when(acc, F.col("batch_rows") - F.col("duplicates")).cast("bigint").alias("inserted"),
        F.when(acc, F.col("rows_written")).cast("bigint").alias("rows_written"),
        F.when(acc, F.col("merge_order")).cast("int").alias("merge_order"),
    )


def merge_recent_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    s = StagedMerge(t)
    merged = M.merge_recent_window(s.history, s.batches(), window_days=30)
    return history_store.write_and_reload(spark, merged, new_output_path(spark, "history"))


def _landed_batches(t: Tables) -> DataFrame:
    return StagedMerge(t).batches().select(*schemas.OFFER_COLUMNS, "merge_at", F.lit("landed").alias("batch_kind"))


def _all_batches(t: Tables) -> DataFrame:
    """Captured runs and landed batches. A run both captured and landed merges its captured batch first."""
    return _collection(t).run_batches().withColumn("batch_kind", F.lit("captured")).unionByName(_landed_batches(t))


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured runs and landed batches merged together in one merge order."""
    t = _tables(spark, tables_dir)
    merged = M.replay(t.history(), _all_batches(t))
    return history_store.write_and_reload(spark, merged, new_output_path(spark, "history"))


def history_change_feed(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Merge all batches into the history kept at `place` and return the feed of its changes.

    Started again with the same place, it merges only the batches that are new since. Without one
    it starts a new table from the given history.
    """
    t = _tables(spark, tables_dir)
    kept = HistoryTable(spark, place or new_output_path(spark, "history_table"), t.history())
    kept.merge(_all_batches(t))
    return kept.changes()


def merge_touched_dates(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Merge landed batches into the history kept at `place`, writing only dates that change; counts per date."""
    t = _tables(spark, tables_dir)
    kept = HistoryTable(spark, place or new_output_path(spark, "history_table"), t.history())
    merged = kept.merge(_landed_batches(t))
    counts = [(F.col(c) if merged else F.lit(0)).cast("long").alias(c) for c in ("inserted", "refreshed")]
    dates = kept.dates().select("collected_date", "rows", *counts)
    return dates.withColumn("rewritten", F.col("inserted") + F.col("refreshed") > 0)


def write_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    history = history_store.with_collected_date(t.history())
    return history_store.write_and_reload(spark, history, new_output_path(spark, "history"))


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.compact_history(_tables(spark, tables_dir).history())


# ---- reports ---------------------------------------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).history()


def current_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.publish_current(_history(spark, tables_dir))


def report_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.report_by_category(_history(spark, tables_dir))


def report_by_promotion_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.report_by_promotion_type(_history(spark, tables_dir))


def report_category_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.report_category_by_type(_history(spark, tables_dir))


def report_all_groupings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.report_all_groupings(_history(spark, tables_dir))


def top_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_discounts(P.current_promotions(_history(spark, tables_dir), TOP_DISCOUNT_COLUMNS), 10)


def top_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _history(spark, tables_dir)
    return P.top_price_changes(h, P.current_promotions(h, ["title", "category_name", "price"]), 10)


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_sellers(P.current_promotions(_history(spark, tables_dir), ["seller", "discount_percent"]), 10)


def validate_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validate_recent(_history(spark, tables_dir), hours=24)


def daily_collection_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.daily_collection_health(_history(spark, tables_dir))


def daily_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.daily_category_report(_history(spark, tables_dir))


def current_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.current_by_category(P.current_promotions(_history(spark, tables_dir), ["category_name", "discount_percent"]))


def top_discounts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_discounts_by_category(P.current_promotions(_history(spark, tables_dir), TOP_DISCOUNT_COLUMNS), 10)


def item_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _history(spark, tables_dir)
    return P.item_price_summary(h, P.current_promotions(h, ["price"]))


def cross_category_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cross_category_items(_history(spark, tables_dir))


def stale_current_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _history(spark, tables_dir)
    current = P.current_promotions(h, ["dedupe_key", "price", "category_name", "last_seen_at"])
    return P.stale_current_items(current, max_micros(h, "last_seen_at"), 72)


def history_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.history_key_audit(_history(spark, tables_dir))


def approx_distinct_items_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_items_by_category(_history(spark, tables_dir))


def approx_discount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_discount_quantiles(_history(spark, tables_dir))


def approx_validate_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_validate_recent(_history(spark, tables_dir), hours=24)


def approx_top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_sellers(P.current_promotions(_history(spark, tables_dir), ["seller"]))


def infer_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricetrail.operators.categorize import infer_product_category as infer

    t = _tables(spark, tables_dir)
    return infer(t.history(), t.categories())


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items at a new low against every earlier price of the item."""
    h = _history(spark, tables_dir)
    cur = P.current_promotions(h, ["title", "category_name", "price", "dedupe_key", "last_seen_at"])
    return P.price_drop_alerts(h, cur)


def _sightings(t: Tables, landed: DataFrame | None = None) -> DataFrame:
    landed = landed or L.Landing(t.staged_text()).accepted_rows()
    return prices.sightings(t.history(), _collection(t, materialize=False).offers, landed)


def price_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's prices over time, returns to an earlier price included."""
    return prices.price_timeline(_sightings(_tables(spark, tables_dir)))


def verify_claimed_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether current items were ever seen at the previous price they claim."""
    t = _tables(spark, tables_dir)
    return prices.verify_claimed_discounts(P.current_promotions(t.history(), ["price", "original_price", "last_seen_at"]), _sightings(t))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level of each category and day against the items' first prices."""
    return prices.category_price_index(_history(spark, tables_dir))


def link_listings_to_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller listings with the catalogue item that has the same title, to compare prices."""
    return prices.link_listings_to_catalogue(P.current_promotions(_history(spark, tables_dir), ["title", "price"]))


def seller_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each current offer's price stands against other sellers of the same product."""
    columns = ["title", "category_name", "seller", "price"]
    return prices.seller_price_rank(P.current_promotions(_history(spark, tables_dir), columns))


def price_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long prices last before they change, per feed category."""
    current = P.current_promotions(_history(spark, tables_dir), ["category_name"])
    # The spells are counted in two ways; written first, pages are parsed only once.
    return price_outlook.price_survival(write_table(spark, price_timeline(spark, tables_dir), "price_timeline"), current)


def forecast_price_drops(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How likely each item is to get cheaper within a week of `as_of`, by default a week before the last capture."""
    t = _tables(spark, tables_dir)
    if as_of is None:
        week = F.expr("INTERVAL 7 DAYS")
        as_of = t.captures().agg(F.max("collected_at") - week).first()[0] or dt.datetime(1970, 1, 1)  # no captures, no items
    return price_outlook.forecast_price_drops(write_table(spark, _sightings(t), "sightings"), as_of)


def monitor_card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often card fields are missing per day and feed, to notice a changed page layout."""
    c = _collection(_tables(spark, tables_dir), materialize=False)
    columns = ["capture_id", "source", "collected_at", "status_code", "card_pos", *schemas.CARD_FIELDS]
    parts = write_table(spark, c.parts.select(columns), "pages_and_cards")
    pages = parts.where(F.col("card_pos").isNull() & (F.col("status_code") == 200))
    return R.monitor_card_fields(pages.select("capture_id", "source", "collected_at"), parts.where(F.col("card_pos").isNotNull()))


def price_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed offer beside its item's price 1, 7 and 30 days earlier."""
    t = _tables(spark, tables_dir)
    landed = write_table(spark, L.Landing(t.staged_text()).accepted_rows(), "accepted_offers")
    # Sightings are used by the instant and by the day; written first, pages are parsed only once.
    return price_courses.price_as_of(landed, write_table(spark, _sightings(t, landed), "sightings"))


def raised_before_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that were raised first and then cut to no less than before the raise."""
    return price_courses.raised_before_discount(price_timeline(spark, tables_dir))


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When items' usual prices moved for good, short promotions aside."""
    return price_courses.price_level_shifts(_sightings(_tables(spark, tables_dir)))


# ---- watching the collection ------------------------------------------------


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, every stretch of more than a day without a good page, with its cause."""
    c = _collection(_tables(spark, tables_dir))
    good = c.offers.select("capture_id", F.lit(True).alias("good")).distinct()
    walled = c.walls.where("walled").select("capture_id", "walled")
    pages = c.facts.join(good, "capture_id", "left").join(walled, "capture_id", "left")
    return monitoring.collection_gaps(pages.fillna(False, ["good", "walled"]))


def rolling_collection_health(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The 24-hour health check at every hour, from the hourly summaries stored at `place`.

    Started again with the same place, it reads only the history rows merged since.
    """
    history = _history(spark, tables_dir)
    summaries = monitoring.store_new_hours(history, place or new_output_path(spark, "hourly_summaries"))
    return monitoring.rolling_collection_health(summaries)
