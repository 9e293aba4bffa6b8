"""Follow runs whose pages land one by one, in any order and between pages of other runs.

The stream keeps the keys of each run's pages in keyed state. Whenever pages of a
run land, the run is walked again from its first page, as the batch job walks it,
so the order of landing doesn't matter and a page landed twice changes nothing.
Only pages' keys are shuffled and kept, never their HTML.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricetrail import site
from pricetrail.operators import cards as K
from pricetrail.session import prepare
from pricetrail.site import DEFAULT_SELECTORS, CardSelectors
from pricetrail.streaming.ingest import captures_stream, read_log, run_each_batch

PROGRESS = "run_progress"
WALKED = "execution_id string, source_idx int, visited_pages long, new_keys long, ended_by string"
LANDED = ["source_idx", "page", "capture_id", "status_code", "dedupe_key", "max_pages", "collected_at"]
OK = 200
DAY_MS = 86_400_000


def requested_pages(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """Pages that their run asked for, with the run's `max_pages`. A run without a request asks for all sources."""
    asked = requests.select("execution_id", "sources", F.col("max_pages").alias("asked_pages"), F.lit(True).alias("asked"))
    pages = captures.join(asked, "execution_id", "left")
    most = F.coalesce(F.nullif("asked_pages", F.lit(0)), F.lit(site.DEFAULT_MAX_PAGES))
    listed = F.col("asked").isNull() | F.array_contains("sources", F.col("source"))
    return pages.withColumn("max_pages", most).filter(listed & F.col("page").between(1, F.col("max_pages")))


def page_keys(pages: DataFrame, sel: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """The offer keys on each page: a row per valid card, and one without a key per page."""
    pages = pages.select("execution_id", "source_idx", "page", "capture_id", "status_code", "collected_at", "html")
    keyed = K.add_dedupe_keys(K.parsed_cards(K.split_pages(pages, sel)))
    key = F.when(K.is_valid_card(), F.col("dedupe_key")).alias("dedupe_key")
    return keyed.filter(F.col("card_pos").isNull() | K.is_valid_card()).select(
        "execution_id", "source_idx", "page", "capture_id", "status_code", "collected_at", key
    )


def walk_run(pages: dict[tuple[int, int], tuple[int | None, set[str]]], max_pages: int) -> Iterator[tuple[int, int, int, str]]:
    """How far each source was walked and why it ended: `source_idx`, visited pages, new keys, cause.

    `pages` holds status and keys by source and page number. A source is walked until a page is missing, failed, has no offers,
    or none that the run hadn't seen on an earlier page.
    """
    seen: set[str] = set()
    for source in sorted({source for source, _ in pages}):
        visited, new, ended_by = 0, 0, "missing"
        while ended_by == "missing" and (source, visited + 1) in pages:
            visited += 1
            status, keys = pages[source, visited]
            fresh = keys - seen
            if status != OK:
                ended_by = "failed"
            elif not keys:
                ended_by = "empty"
            elif not fresh:
                ended_by = "stale"
            else:
                new += len(fresh)
                seen |= fresh
                if visited == max_pages:
                    ended_by = "limit"
        yield source, visited, new, ended_by


def _follow(key: tuple[str], rows: Iterator[pd.DataFrame], state: GroupState, forget_after_days: int | None) -> Iterator[pd.DataFrame]:
    """Add landed pages to a run's state and walk the run; forget a run whose timer has run out."""
    if state.hasTimedOut:
        state.remove()
        return
    max_pages, pages, latest = 0, {}, 0
    if state.exists:
        max_pages, known = json.loads(state.get[0])
        pages = {(source, page): (capture, status, set(keys)) for source, page, capture, status, keys in known}
    for part in rows:
        for source, page, capture, status, dedupe_key, max_pages, collected_at in part[LANDED].itertuples(index=False):
            status = None if pd.isna(status) else int(status)
            latest = max(latest, int(collected_at.timestamp() * 1000))
            # Of two captures of one page, the one with the smaller id counts.
            if (source, page) not in pages or capture < pages[source, page][0]:
                pages[source, page] = (capture, status, set())
            if capture == pages[source, page][0] and dedupe_key is not None:
                pages[source, page][2].add(dedupe_key)
    known = [(*map(int, (*place, capture)), status, sorted(keys)) for place, (capture, status, keys) in pages.items()]
    state.update((json.dumps([int(max_pages), known]),))
    if forget_after_days is not None:
        state.setTimeoutTimestamp(max(latest, state.getCurrentWatermarkMs()) + forget_after_days * DAY_MS)
    walked = walk_run({place: (status, keys) for place, (_, status, keys) in pages.items()}, max_pages)
    yield pd.DataFrame([(*key, *source) for source in walked], columns=[c.split()[0] for c in WALKED.split(", ")])


def follow_runs(
    spark: SparkSession,
    landing: str,
    requests: DataFrame,
    work: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    forget_after_days: int | None = None,
) -> DataFrame:
    """Drain the pages that have landed and return how far each source of each run was walked.

    Can be started again at any time; `checkpoint` holds progress and state. The state grows by the keys of
    each run. With `forget_after_days`, a run is forgotten, and its last result stands, once pages
    collected so much later have landed; pages landing later than that are left out.
    """
    prepare(spark)
    pages = requested_pages(captures_stream(spark, landing, max_files_per_trigger), requests)
    most = requests.select("execution_id", F.coalesce(F.nullif("max_pages", F.lit(0)), F.lit(site.DEFAULT_MAX_PAGES)).alias("max_pages"))
    keys = page_keys(pages).join(most, "execution_id", "left").fillna(site.DEFAULT_MAX_PAGES, ["max_pages"])
    timer = GroupStateTimeout.NoTimeout
    if forget_after_days is not None:
        keys, timer = keys.withWatermark("collected_at", f"{forget_after_days} days"), GroupStateTimeout.EventTimeTimeout
    follow = partial(_follow, forget_after_days=forget_after_days)
    walked = keys.groupBy("execution_id").applyInPandasWithState(follow, WALKED, "pages string", "update", timer)
    run_each_batch(walked, work, PROGRESS, checkpoint)
    return run_progress(spark, work)


def run_progress(spark: SparkSession, work: str) -> DataFrame:
    """The latest result for each source of each run."""
    logged = read_log(spark, work, PROGRESS, f"{WALKED}, batch_id long")
    newest = F.max_by(F.struct("visited_pages", "new_keys", "ended_by"), "batch_id").alias("newest")
    return logged.groupBy("execution_id", "source_idx").agg(newest).select("execution_id", "source_idx", "newest.*")
