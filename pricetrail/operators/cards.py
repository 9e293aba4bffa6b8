"""From captured pages to product cards and normalised offers.

`split_pages` is the only step that runs Python on the executors (the card
splitter, batch by batch through Arrow). Everything after it is built-in
column expressions, so filters and projections stay in whole-stage codegen.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail import schemas, site
from pricetrail.functions import columns as C
from pricetrail.functions import html_cards
from pricetrail.operators.common import broadcast_if_small
from pricetrail.site import DEFAULT_SELECTORS, CardSelectors

CARD_KEY = ["capture_id", "card_pos"]
PARSE_SPLITS_PER_CORE = 4
PAGES_PER_TASK = 1000


def spread_for_parsing(pages: DataFrame, scan_splits: int | None) -> DataFrame:
    """Deal pages out evenly for the CPU-heavy card splitter, at most about PAGES_PER_TASK to a task.

    `scan_splits` is the number of splits of the capture scan. Pages compress so well
    that one split can hold many thousands. Where splits are fewer than the
    cluster's cores or hold more pages than that, pages are spread by capture_id first. So
    are the pages of a stream, whose number is not known ahead.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    # Pages differ a lot in size; several splits per core even out the tasks.
    tasks = cores * PARSE_SPLITS_PER_CORE
    if pages.isStreaming:
        return pages.repartition(tasks, "capture_id")
    if scan_splits is None:
        return pages
    full_tasks = pages.select("capture_id").count() // PAGES_PER_TASK + 1
    if scan_splits < max(cores, full_tasks):
        return pages.repartition(max(tasks, full_tasks), "capture_id")
    return pages


def scan_splits(df: DataFrame) -> int:
    """Number of splits of a scan (file planning only; runs no job on a plain table scan)."""
    return df.rdd.getNumPartitions()


def split_pages(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS, splits: int | None = None) -> DataFrame:
    """Each page's own row, without its HTML, and one row per card with its raw text fields.

    Rows keep all other columns of `pages`; on the page's own row `card_pos` and the card fields are
    null. Only pages that answered 200 can hold cards. HTML is needed for nothing else once this is done, so
    later steps join and filter these small rows. `splits` is the capture scan's
    split count (see `spread_for_parsing`).
    """
    source = pages.withColumn("html", F.when(F.col("status_code") == 200, F.col("html")))
    fields = [f for f in source.schema.fields if f.name != "html"] + [f for f in schemas.CARDS.fields if f.name in ("card_pos", *schemas.CARD_FIELDS)]
    return spread_for_parsing(source, splits).mapInArrow(partial(html_cards.split_pages, sel=selectors), StructType(fields))


def normalize_prices(cards: DataFrame) -> DataFrame:
    return cards.withColumn("price", C.parse_money("price_fraction", "price_cents")).withColumn(
        "original_price", C.parse_money("previous_fraction", "previous_cents")
    )


def extract_item_ids(cards: DataFrame) -> DataFrame:
    return cards.withColumn("item_id", C.item_id("url"))


def clean_seller_and_image(cards: DataFrame) -> DataFrame:
    return cards.withColumn("seller", C.seller("seller_text")).withColumn(
        "image_url", C.image_url("image_data_src", "image_src")
    )


def label_promotion_types(cards: DataFrame) -> DataFrame:
    return cards.withColumn("promotion_type", C.promotion_type("highlight", "countdown"))


def resolve_categories(sources: DataFrame, categories: DataFrame) -> DataFrame:
    """Category id and display name of every distinct feed URL in `sources.source`.

    An id missing from the lookup is its own name; a URL with no id gets the
    general category.
    """
    distinct = sources.select("source").where(F.col("source").isNotNull()).distinct()
    with_id = distinct.withColumn("category", C.category_id("source"))
    lookup = categories.select("category", F.col("category_name").alias("_name")).dropDuplicates(
        ["category"]
    )
    joined = with_id.join(broadcast_if_small(lookup), "category", "left")
    name = F.when(F.col("category") == site.GENERAL_CATEGORY, F.lit(site.GENERAL_CATEGORY_NAME))
    return joined.select(
        "source",
        "category",
        F.coalesce(name, F.col("_name"), F.col("category")).alias("category_name"),
    )


def parsed_cards(cards: DataFrame) -> DataFrame:
    """Cards with every derived field: prices, item id, seller, image and badge."""
    return label_promotion_types(clean_seller_and_image(extract_item_ids(normalize_prices(cards))))


def is_valid_card() -> F.Column:
    return (
        F.col("title").isNotNull()
        & F.col("url").isNotNull()
        & (F.col("url") != "")
        & F.col("item_id").isNotNull()
        & F.col("price").isNotNull()
    )


def keep_valid_cards(cards: DataFrame) -> DataFrame:
    """Cards that make an offer: title, link, item id and price (zero is a valid price)."""
    return parsed_cards(cards).where(is_valid_card())


def compute_discounts(offers: DataFrame) -> DataFrame:
    return offers.withColumn(
        "discount_percent", C.discount_percent("original_price", "price")
    )


def add_dedupe_keys(offers: DataFrame, marketplace: str = site.MARKETPLACE) -> DataFrame:
    mk = F.col("marketplace") if "marketplace" in offers.columns else F.lit(marketplace)
    return offers.withColumn("dedupe_key", C.dedupe_key(mk, "item_id", "price"))


OFFER_OUTPUT = [
    "capture_id",
    "card_pos",
    "execution_id",
    "source",
    "source_idx",
    "page",
    "marketplace",
    "item_id",
    "url",
    "title",
    "price",
    "original_price",
    "discount_percent",
    "seller",
    "image_url",
    "currency",
    "category",
    "category_name",
    "promotion_type",
    "dedupe_key",
    "collected_at",
]


def build_offers(
    cards: DataFrame,
    source_categories: DataFrame,
    marketplace: str = site.MARKETPLACE,
    currency: str = site.CURRENCY,
) -> DataFrame:
    """Every valid card as a normalised offer, promotion or not.

    `source_categories` is `resolve_categories` output. Offers failing the offer
    contract (a null required column) are dropped.
    """
    return offer_columns(cards, source_categories, marketplace, currency).where(is_offer()).select(OFFER_OUTPUT)


def offer_columns(
    cards: DataFrame,
    source_categories: DataFrame,
    marketplace: str = site.MARKETPLACE,
    currency: str = site.CURRENCY,
) -> DataFrame:
    """All cards with the columns of an offer; `is_offer` tells which are one."""
    parsed = parsed_cards(cards).withColumns({"marketplace": F.lit(marketplace), "currency": F.lit(currency)})
    with_category = parsed.join(source_categories, "source", "left")
    return add_dedupe_keys(compute_discounts(with_category), marketplace)


def is_offer() -> F.Column:
    return is_valid_card() & offer_contract_ok()


def offer_contract_ok() -> F.Column:
    """True when every required offer column is present (typed offers always carry a zone)."""
    cond = F.lit(True)
    for c in schemas.REQUIRED_OFFER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond
