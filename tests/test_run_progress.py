"""Runs followed across files, on pages made up for the tests."""

import datetime as dt

from test_pages_pipeline import FEED, FEED2, T0, card, page

from pricetrail import schemas
from pricetrail.streaming.run_progress import follow_runs, walk_run

A, B, C = (card(f"MLB10000{i}", "10") for i in range(3))
REQUESTS = [("run1", T0, "api", [FEED, FEED2], 2, False, None), ("run2", T0, "api", [FEED], 0, True, T0)]


def capture(n, run, source, number, html, status=200, at=T0):
    feed = (FEED, FEED2)[source]
    return (n, run, feed, source, number, status, feed, html, at)


def land(spark, path, *captures):
    spark.createDataFrame(captures, schemas.CAPTURES).coalesce(1).write.mode("append").parquet(path)


def progress(df):
    return {(r["execution_id"], r["source_idx"]): tuple(r)[2:] for r in df.collect()}


def test_pages_of_mixed_runs_land_in_any_order(spark, tmp_path):
    landing, work, checkpoint = (str(tmp_path / name) for name in ("landing", "work", "checkpoint"))
    requests = spark.createDataFrame(REQUESTS, schemas.COLLECT_REQUESTS)

    def follow():
        return progress(follow_runs(spark, landing, requests, work, checkpoint, max_files_per_trigger=1))

    # The second page of a source lands first, then pages of other runs, then the first page.
    land(spark, landing, capture(2, "run1", 0, 2, page(B)), capture(9, "own", 1, 1, None, None))
    land(spark, landing, capture(4, "run1", 1, 1, page(A, B)), capture(5, "run2", 1, 1, page(A)), capture(6, "run2", 0, 1, page()))
    got = follow()
    assert got == {("run1", 0): (0, 0, "missing"), ("run1", 1): (1, 2, "missing"), ("own", 1): (1, 0, "failed"), ("run2", 0): (1, 0, "empty")}

    # Once it is there, the first source has shown both offers before the second does. A page landed twice changes nothing.
    land(spark, landing, capture(1, "run1", 0, 1, page(A, A)), capture(2, "run1", 0, 2, page(B)))
    land(spark, landing, capture(3, "run1", 0, 3, page(C)))
    assert follow() == got | {("run1", 0): (2, 2, "limit"), ("run1", 1): (1, 0, "stale")}
    assert follow() == got | {("run1", 0): (2, 2, "limit"), ("run1", 1): (1, 0, "stale")}


def test_runs_are_forgotten_when_asked(spark, tmp_path):
    landing, work, checkpoint = (str(tmp_path / name) for name in ("landing", "work", "checkpoint"))
    requests = spark.createDataFrame(REQUESTS, schemas.COLLECT_REQUESTS)

    def follow():
        return progress(follow_runs(spark, landing, requests, work, checkpoint, forget_after_days=2))

    land(spark, landing, capture(1, "run1", 0, 1, page(A)))
    assert follow() == {("run1", 0): (1, 1, "missing")}
    land(spark, landing, capture(2, "run2", 0, 1, page(A), at=T0 + dt.timedelta(days=9)))
    follow()
    land(spark, landing, capture(3, "run1", 0, 2, page(B)))
    assert follow() == {("run1", 0): (1, 1, "missing"), ("run2", 0): (1, 1, "missing")}


def test_a_source_is_walked_up_to_its_first_gap():
    pages = {(0, 1): (200, {"a"}), (0, 3): (200, {"b"}), (2, 1): (200, {"a", "b"}), (2, 2): (200, {"b"})}
    assert list(walk_run(pages, 5)) == [(0, 1, 1, "missing"), (2, 2, 1, "stale")]
