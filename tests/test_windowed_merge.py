"""The windowed merge equals merging accepted batches one at a time with a date window."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from conftest import tables_dir
from pricetrail import schemas
from pricetrail.operators.merge import merge_recent_window
from pricetrail.plans import jobs
from pricetrail.sources.tables import Tables

WINDOW_DAYS = 30


def _sequential(history, batches):
    rows = [dict(h) for h in history]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["dedupe_key"]].append(r)
    order = sorted({(b["merge_at"], b["execution_id"]) for b in batches})
    per_batch = defaultdict(list)
    for b in batches:
        per_batch[(b["merge_at"], b["execution_id"])].append(b)
    for merge_at, eid in order:
        cutoff = merge_at.date() - dt.timedelta(days=WINDOW_DAYS)
        for b in per_batch[(merge_at, eid)]:
            hits = [r for r in by_key[b["dedupe_key"]] if r["collected_date"] >= cutoff]
            if hits:
                for r in hits:
                    r["last_seen_at"] = merge_at
                    r["promotion_type"] = b["promotion_type"]
            else:
                new = {k: v for k, v in b.items() if k != "merge_at"}
                new.update(inserted_at=merge_at, last_seen_at=merge_at, collected_date=b["collected_at"].date())
                rows.append(new)
                by_key[b["dedupe_key"]].append(new)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_windowed_merge_matches_sequential_loop(spark, scale):
    d = tables_dir(scale)
    t = Tables(spark, d)
    history = [r.asDict() for r in t.history().collect()]
    batches = [r.asDict() for r in jobs.StagedMerge(jobs._tables(spark, d)).batches().collect()]
    want = _sequential(history, batches)
    got = [r.asDict() for r in jobs.merge_recent_window(spark, d).collect()]
    def key(r):
        return repr(sorted(r.items()))

    assert sorted(map(key, got)) == sorted(map(key, want))
    assert len(got) >= len(history)
    if scale == "sf0.01":
        assert len(got) > len(history)


def test_late_batches_and_rows_leaving_the_window(spark):
    """Offers made up for the test, some collected long before their batch is merged."""
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)

    def offer(key, run, collected):
        row = dict.fromkeys(schemas.OFFER_COLUMNS)
        return row | {"dedupe_key": key, "execution_id": run, "collected_at": collected, "promotion_type": rng.choice([None, "A", "B"])}

    history, batches = [], []
    for key in "abcdefgh":
        for _ in range(rng.randint(0, 3)):
            at = start + dt.timedelta(days=rng.randint(0, 60))
            history.append(offer(key, "old", at) | {"inserted_at": at, "last_seen_at": at, "collected_date": at.date()})
    for run in range(40):
        merged = start + dt.timedelta(days=rng.randint(40, 200), hours=rng.choice([0, 5]))
        for key in rng.sample("abcdefgh", 3):
            collected = merged - dt.timedelta(days=rng.choice([0, 0, 1, 29, 30, 31, 70]))
            batches.append(offer(key, f"run{run:02}", collected) | {"merge_at": merged})
    types = {f.name: f.dataType for f in schemas.HISTORY.fields}
    offers = ", ".join(f"{c} {types[c].simpleString()}" for c in schemas.OFFER_COLUMNS)
    old = spark.createDataFrame([tuple(r[c] for c in schemas.HISTORY_COLUMNS) for r in history], schemas.HISTORY)
    new = spark.createDataFrame(
        [tuple(r[c] for c in [*schemas.OFFER_COLUMNS, "merge_at"]) for r in batches], f"{offers}, merge_at timestamp"
    )
    got = [r.asDict() for r in merge_recent_window(old, new, WINDOW_DAYS).collect()]
    want = _sequential(history, batches)
    assert sorted(repr(sorted(r.items())) for r in got) == sorted(repr(sorted(r.items())) for r in want)
    assert len(got) > len(history) + 8
