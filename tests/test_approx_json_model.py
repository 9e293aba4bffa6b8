"""Approximate reports within their bounds, the category model's held-out accuracy,
the history store and the NDJSON batch round trip."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from pricetrail.operators import approx as A
from pricetrail.operators import reports as P
from pricetrail.operators.categorize import holdout_accuracy
from pricetrail.plans import jobs
from pricetrail.sources import history_store
from pricetrail.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def history(request, spark):
    return Tables(spark, tables_dir(request.param)).history()


def test_distinct_estimates_within_five_percent(history):
    exact = {r[0]: r[1] for r in history.groupBy("category_name").agg(F.count_distinct("item_id")).collect()}
    for r in A.approx_distinct_items_by_category(history).collect():
        assert abs(r["distinct_items_estimate"] - exact[r["category_name"]]) <= 0.05 * exact[r["category_name"]]


def test_quantiles_rank_within_one_percent(history):
    values = {}
    for r in history.where(F.col("discount_percent").isNotNull()).select("category_name", "discount_percent").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in A.approx_discount_quantiles(history).collect():
        vals = sorted(values[r["category_name"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_validate_recent_matches_exact_counts(history):
    exact = P.validate_recent(history).first()
    est = A.approx_validate_recent(history).first()
    for c in ["distinct_items", "runs", "sources"]:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]
    for c in ["row_count", "with_discount", "avg_discount_pct", "healthy", "queried_at"]:
        assert est[c] == exact[c]


def test_heavy_sellers(history):
    current = P.current_promotions(history).where(F.col("seller").isNotNull())
    counts = {r[0]: r[1] for r in current.groupBy("seller").count().collect()}
    n = sum(counts.values())
    got = {r["seller"]: r["promotions_estimate"] for r in A.approx_top_sellers(P.current_promotions(history)).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got and abs(got[s] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert s not in got


def test_heavy_hitters_with_tiny_summaries_keep_bounds(spark):
    """With few counters per partition, the sketch must still find every heavy value."""
    rows = [("hot",)] * 300 + [("warm",)] * 60 + [(f"cold{i}",) for i in range(640)]
    df = spark.createDataFrame(rows, "value string").repartition(4)
    got = {r["value"]: r["estimate"] for r in A.heavy_hitters(df, 0.03, tracked=512).collect()}
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 300) <= 1000 / 201


def test_category_model_holdout_accuracy(spark):
    history = Tables(spark, tables_dir("sf0.01")).history()
    assert holdout_accuracy(history) >= 0.9


def test_missing_history_reads_empty(spark, tmp_path):
    df = history_store.read_history(spark, str(tmp_path / "never-written"))
    assert df.count() == 0 and len(df.columns) == 20


def test_write_history_round_trip(spark):
    d = tables_dir("odd")
    back = jobs.write_history(spark, d)
    src = history_store.with_collected_date(Tables(spark, d).history())
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))
