"""Collection runs: settings, the pages a run visits, and per-run deduplication.

A run walks its sources in order and each source's pages from 1 upward,
sharing one set of seen keys; a source stops at its first failed page, empty
page or page with nothing new. `cut_pagination` replays that walk from the
captured pages as a fold per run over page key sets only (never HTML). A run's
pages are bounded by its request (at most `max_pages` per listed source), so
each fold is small; runs fold in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail import schemas, site
from pricetrail.functions.columns import utc_date
from pricetrail.operators.common import broadcast_if_small

PAGE_KEY = ["execution_id", "source_idx", "page"]


def resolve_run_settings(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Effective settings of every run found in the requests or the captures.

    A run with no request lists its captured sources (ordered by their smallest
    source_idx), uses the default page limit, persists, and merges at its
    latest capture time. A persisted run with no merge time merges at its
    latest capture time as well.
    """
    per_source = captures.groupBy("execution_id", "source").agg(F.min("source_idx").alias("_idx"))
    cap_sources = per_source.groupBy("execution_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_idx", "source"))), lambda x: x["source"]
        ).alias("_cap_sources")
    )
    cap_stats = captures.groupBy("execution_id").agg(
        F.count_distinct("capture_id").alias("_pages"),
        F.max("collected_at").alias("_last_capture"),
    )
    caps = cap_sources.join(cap_stats, "execution_id")
    req = requests.select(
        "execution_id",
        F.lit(True).alias("_req"),
        F.col("sources").alias("_req_sources"),
        F.col("max_pages").alias("_req_max"),
        F.col("persist").alias("_req_persist"),
        F.col("merge_at").alias("_req_merge"),
    )
    j = req.join(caps, "execution_id", "full_outer")
    has_request = F.coalesce(F.col("_req"), F.lit(False))
    req_max = F.when(F.col("_req_max").isNull() | (F.col("_req_max") == 0), F.lit(site.DEFAULT_MAX_PAGES)).otherwise(
        F.col("_req_max")
    )
    persist = F.when(has_request, F.col("_req_persist")).otherwise(F.lit(True))
    merge_at = F.when(has_request, F.col("_req_merge"))
    effective = F.when(persist & merge_at.isNotNull(), merge_at).when(persist, F.col("_last_capture"))
    return j.select(
        "execution_id",
        has_request.alias("has_request"),
        F.when(has_request, F.col("_req_sources")).otherwise(F.col("_cap_sources")).alias("sources"),
        F.when(has_request, req_max).otherwise(F.lit(site.DEFAULT_MAX_PAGES)).cast("int").alias("max_pages"),
        persist.alias("persist"),
        effective.alias("effective_merge_at"),
        F.coalesce(F.col("_pages"), F.lit(0)).cast("bigint").alias("captured_pages"),
    )


def one_copy_per_page(captures: DataFrame) -> DataFrame:
    """Captures with a single row per capture_id (a page landed twice repeats its row)."""
    tagged = with_origin(captures)
    return drop_copies(tagged, tagged).select(captures.columns)


def with_origin(captures: DataFrame) -> DataFrame:
    """Captures with `_origin`, the file and row they were read from.

    Inputs without file metadata (in-memory frames) are deduplicated with `dropDuplicates` instead.
    """
    from pyspark.errors import AnalysisException

    try:
        tagged = captures.withColumn("_origin", F.concat_ws("#", "_metadata.file_path", "_metadata.row_index"))
        tagged.schema
        return tagged
    except AnalysisException:
        return captures.dropDuplicates(["capture_id"]).withColumn("_origin", F.lit(None).cast("string"))


def drop_copies(rows: DataFrame, tagged: DataFrame) -> DataFrame:
    """Rows made from captures, without those of copies of a page. `tagged` is `with_origin` output.

    Of a repeated page the copy with the smallest origin stays. Repeated pages are found from a scan of ids alone.
    """
    winners = (
        tagged.select("capture_id", "_origin")
        .groupBy("capture_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_origin").alias("_keep"))
        .where((F.col("_n") > 1) & F.col("_keep").isNotNull())
        .select("capture_id", "_keep")
    )
    joined = rows.join(broadcast_if_small(winners), "capture_id", "left")
    return joined.where(F.col("_keep").isNull() | (F.col("_origin") == F.col("_keep"))).select(rows.columns)


def requested_sources(settings: DataFrame) -> DataFrame:
    """(execution_id, source, max_pages) for every source a run lists."""
    return (
        settings.select("execution_id", "max_pages", F.explode("sources").alias("source"))
        .where(F.col("source").isNotNull())
        .dropDuplicates(["execution_id", "source"])
    )


def requested_captures(captures: DataFrame, settings: DataFrame) -> DataFrame:
    """Captured rows of listed sources and pages 1..max_pages (copies of a page kept)."""
    allowed = broadcast_if_small(requested_sources(settings))
    joined = captures.join(allowed, ["execution_id", "source"])
    return joined.where((F.col("page") >= 1) & (F.col("page") <= F.col("max_pages"))).select(
        captures.columns
    )


def scan_pages(captures: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per distinct capture_id a run requested, all capture columns kept."""
    return requested_captures(one_copy_per_page(captures), settings)


def wall_marker_found(markers=site.WALL_MARKERS) -> F.Column:
    """True when the final URL or the body contains a login-wall marker (case-sensitive)."""
    hits = [
        F.coalesce(F.col("final_url").contains(m), F.lit(False))
        | F.coalesce(F.col("html").contains(m), F.lit(False))
        for m in markers
    ]
    return reduce(lambda a, b: a | b, hits)


def fetch_class(status: F.Column) -> F.Column:
    return (
        F.when(status.isNull() | status.isin(*site.TRANSIENT_STATUSES), F.lit("transient"))
        .when((status >= 200) & (status <= 399), F.lit("ok"))
        .otherwise(F.lit("permanent"))
    )


def classify_fetches(captures: DataFrame) -> DataFrame:
    """Every distinct capture labelled ok, transient or permanent, as the retry rule would."""
    return (
        captures.select("capture_id", "execution_id", "source", "page", "status_code")
        .dropDuplicates(["capture_id"])
        .withColumn("fetch_class", fetch_class(F.col("status_code")))
    )


def page_key_sets(offers: DataFrame) -> DataFrame:
    """Distinct valid keys of each captured page."""
    return offers.groupBy("capture_id").agg(F.array_distinct(F.collect_list("dedupe_key")).alias("keys"))


_VISIT = T.StructType(
    [
        T.StructField("source_idx", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("capture_id", T.LongType()),
        T.StructField("stops", T.BooleanType()),
    ]
)


def cut_pagination(facts: DataFrame, offers: DataFrame) -> DataFrame:
    """The pages each run visits, and whether each one ended its source.

    `facts` holds one row per requested page and `offers` the valid offers (with
    `capture_id` and `dedupe_key`). Per (run, source_idx, page) the smallest
    capture_id counts. Per run, an ordered fold walks the pages carrying the
    seen key set; a page is visited when it is page 1 or follows a visited
    page that did not stop, and stops when it failed, has no valid offer or
    adds no new key.
    """
    first_copy = facts.groupBy(*PAGE_KEY).agg(
        F.min(F.struct("capture_id", "status_code")).alias("_p")
    )
    keys = page_key_sets(offers)
    pages = first_copy.select(
        *PAGE_KEY, F.col("_p.capture_id").alias("capture_id"), F.col("_p.status_code").alias("status_code")
    ).join(keys, "capture_id", "left")
    ok = (F.col("status_code") == 200) & F.coalesce(F.size("keys") > 0, F.lit(False))
    entry = F.struct(
        "source_idx",
        "page",
        "capture_id",
        ok.alias("ok"),
        F.coalesce(F.col("keys"), F.array().cast("array<string>")).alias("keys"),
    )
    per_run = pages.groupBy("execution_id").agg(F.array_sort(F.collect_list(entry)).alias("_pages"))

    init = F.struct(
        F.array().cast("array<string>").alias("seen"),
        F.lit(-1).alias("src"),
        F.lit(1).alias("next"),
        F.lit(True).alias("alive"),
        F.array().cast(T.ArrayType(_VISIT)).alias("out"),
    )

    def step(acc, x):
        new_src = x["source_idx"] != acc["src"]
        alive = F.when(new_src, F.lit(True)).otherwise(acc["alive"])
        expected = F.when(new_src, F.lit(1)).otherwise(acc["next"])
        visit = alive & (x["page"] == expected)
        fresh = F.array_except(x["keys"], acc["seen"])
        stops = ~x["ok"] | (F.size(fresh) == 0)
        visited = F.struct(
            x["source_idx"].alias("source_idx"),
            x["page"].alias("page"),
            x["capture_id"].alias("capture_id"),
            stops.alias("stops"),
        )
        return F.struct(
            F.when(visit & ~stops, F.concat(acc["seen"], fresh)).otherwise(acc["seen"]).alias("seen"),
            x["source_idx"].alias("src"),
            (expected + 1).alias("next"),
            (visit & ~stops).alias("alive"),
            F.when(visit, F.concat(acc["out"], F.array(visited))).otherwise(acc["out"]).alias("out"),
        )

    walked = per_run.select("execution_id", F.explode(F.aggregate("_pages", init, step)["out"]).alias("v"))
    return walked.select(
        "execution_id",
        F.col("v.source_idx").alias("source_idx"),
        F.col("v.page").alias("page"),
        F.col("v.capture_id").alias("capture_id"),
        F.col("v.stops").alias("stops"),
    )


def offers_on_visited(offers: DataFrame, visited: DataFrame) -> DataFrame:
    """Offers of visited pages; adaptive execution broadcasts the page list when it is small."""
    return offers.join(visited.select("capture_id"), "capture_id", "left_semi")


def dedupe_within_run(offers: DataFrame, visited: DataFrame) -> DataFrame:
    """Offers of visited pages whose key was not on an earlier visited page of the run.

    All offers of a key on its first visited page survive (repeats on a page
    included). The window is per (run, key), so groups are bounded by the run's pages.
    """
    on_visited = offers_on_visited(offers, visited)
    first = F.min(F.struct("source_idx", "page")).over(Window.partitionBy("execution_id", "dedupe_key"))
    marked = on_visited.withColumn("_first", first)
    return marked.where(F.struct("source_idx", "page") == F.col("_first")).drop("_first")


def keep_real_promotions(offers: DataFrame) -> DataFrame:
    """Offers whose previous price is present and strictly above the price."""
    return offers.where(F.col("original_price").isNotNull() & (F.col("original_price") > F.col("price")))


def valid_offer_counts(offers: DataFrame) -> DataFrame:
    return offers.groupBy("capture_id").agg(F.count(F.lit(1)).alias("valid_offers"))


def flag_walled_pages(visited: DataFrame, facts: DataFrame, offers: DataFrame) -> DataFrame:
    """Visited 200 pages with no valid offer whose URL or body shows a login-wall marker."""
    v = visited.select("capture_id").join(
        facts.select("capture_id", "execution_id", "source_idx", "page", "status_code", "has_marker"),
        "capture_id",
    ).where(F.col("status_code") == 200)
    counted = v.join(valid_offer_counts(offers), "capture_id", "left").withColumn(
        "valid_offers", F.coalesce("valid_offers", F.lit(0)).cast("bigint")
    )
    return counted.select(
        "capture_id",
        "execution_id",
        "source_idx",
        "page",
        "valid_offers",
        ((F.col("valid_offers") == 0) & F.col("has_marker")).alias("walled"),
    )


def page_yield(visited: DataFrame, offers: DataFrame, kept: DataFrame) -> DataFrame:
    """Per visited page with valid offers: offers found and offers new to the run."""
    found = offers_on_visited(offers, visited).groupBy("capture_id").agg(F.count(F.lit(1)).alias("found"))
    new = kept.groupBy("capture_id").agg(F.count(F.lit(1)).alias("new"))
    pages = visited.select("capture_id", *PAGE_KEY).join(found, "capture_id").join(new, "capture_id", "left")
    return pages.select(
        *PAGE_KEY,
        F.col("found").cast("bigint").alias("found"),
        F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
    )


def source_page_yield(visited: DataFrame, facts: DataFrame, yields: DataFrame) -> DataFrame:
    """Per feed URL over all runs: visited pages, pages with offers, offers found and new."""
    v = visited.join(facts.select("capture_id", "source"), "capture_id").select("source", *PAGE_KEY)
    y = yields.withColumn("_has", F.lit(1))
    joined = v.join(y, PAGE_KEY, "left")
    return joined.groupBy("source").agg(
        F.count_distinct("execution_id").alias("runs"),
        F.count(F.lit(1)).alias("visited_pages"),
        F.count("_has").alias("pages_with_offers"),
        F.coalesce(F.sum("found"), F.lit(0)).cast("bigint").alias("found"),
        F.coalesce(F.sum("new"), F.lit(0)).cast("bigint").alias("new"),
    )


def run_fetch_health(
    captures: DataFrame, scanned: DataFrame, visited: DataFrame, classes: DataFrame, walls: DataFrame
) -> DataFrame:
    """Per captured run: pages captured, requested, visited, fetch outcomes and walls."""
    runs = captures.select("execution_id").distinct()
    cls = classes.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("captured_pages"),
        F.count(F.when(F.col("fetch_class") == "ok", 1)).alias("ok_fetches"),
        F.count(F.when(F.col("fetch_class") == "transient", 1)).alias("transient_fetches"),
        F.count(F.when(F.col("fetch_class") == "permanent", 1)).alias("permanent_fetches"),
    )
    req = scanned.groupBy("execution_id").agg(F.count(F.lit(1)).alias("requested_pages"))
    vis = visited.groupBy("execution_id").agg(F.count(F.lit(1)).alias("visited_pages"))
    wal = walls.groupBy("execution_id").agg(F.count(F.when(F.col("walled"), 1)).alias("walled_pages"))
    j = runs.join(cls, "execution_id", "left").join(req, "execution_id", "left")
    j = j.join(vis, "execution_id", "left").join(wal, "execution_id", "left")
    counts = [
        "captured_pages",
        "requested_pages",
        "visited_pages",
        "ok_fetches",
        "transient_fetches",
        "permanent_fetches",
        "walled_pages",
    ]
    return j.select(
        "execution_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("walled_pages"), F.lit(0)) > 0).alias("walled"),
    )


def run_reconciliation(requests: DataFrame, captures: DataFrame, staged: DataFrame) -> DataFrame:
    """Requested runs against captured pages and landed batches."""
    req = requests.select("execution_id", F.lit(True).alias("requested"), "persist")
    cap = captures.groupBy("execution_id").agg(F.count_distinct("capture_id").alias("captured_pages"))
    stg = staged.groupBy("execution_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    j = req.join(cap, "execution_id", "full_outer").join(stg, "execution_id", "full_outer")
    return j.select(
        "execution_id",
        F.coalesce("requested", F.lit(False)).alias("requested"),
        F.col("captured_pages").isNotNull().alias("captured"),
        F.col("staged_rows").isNotNull().alias("staged"),
        F.col("persist"),
        F.coalesce("captured_pages", F.lit(0)).cast("bigint").alias("captured_pages"),
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
    )


def monitor_card_fields(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per day and feed, how often pages have no card and each card field is missing.

    `pages` holds the pages that were split (`capture_id`, `source`, `collected_at`).
    `previous_share` is the share on the feed's latest earlier day, so a jump shows a
    changed page layout.
    """
    group = ["day", "source"]
    with_cards = cards.select("capture_id").distinct().withColumn("has_card", F.lit(True))
    page_counts = pages.join(with_cards, "capture_id", "left").groupBy(utc_date("collected_at").alias("day"), "source").agg(
        F.lit("card").alias("field"), F.count("*").alias("checked"), F.count_if(F.col("has_card").isNull()).alias("missing")
    )
    absent = [F.count_if(F.col(f).isNull() | (F.col(f) == "")).alias(f) for f in schemas.CARD_FIELDS]
    field_counts = (
        cards.groupBy(utc_date("collected_at").alias("day"), "source")
        .agg(F.count("*").alias("checked"), *absent)
        .unpivot([*group, "checked"], schemas.CARD_FIELDS, "field", "missing")
        .select(*group, "field", "checked", "missing")
    )
    shares = page_counts.unionByName(field_counts).withColumn("missing_share", F.col("missing") / F.col("checked"))
    before = Window.partitionBy("source", "field").orderBy("day")
    return shares.withColumn("previous_share", F.lag("missing_share").over(before))
