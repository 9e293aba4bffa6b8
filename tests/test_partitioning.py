"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from conftest import tables_dir
from pricetrail.plans import jobs

# Landed batches in the odd tables all fail the staged contract, so merges use the clean tables.
QUERIES = [
    ("current_promotions", "odd"),
    ("summarize_runs", "odd"),
    ("cut_pagination", "odd"),
    ("top_discounts_by_category", "odd"),
    ("replay_history", "sf0.01"),
    ("latest_per_key", "sf0.01"),
    ("merge_recent_window", "sf0.01"),
]


@pytest.mark.parametrize("name,scale", QUERIES)
def test_same_result_with_other_partition_counts(spark, name, scale):
    d = tables_dir(scale)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(repr, getattr(jobs, name)(spark, d).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
