"""Seller ranks and price survival against plain loops, on offers made up for the tests."""

import datetime as dt
import random

import pytest

from pricetrail.operators.landing import merge_positions

START = dt.datetime(2026, 3, 1)


def test_batches_are_numbered_in_merge_order(spark):
    rng = random.Random(2)
    rows = [(f"run{i}", START + dt.timedelta(hours=rng.choice([0, 3, 24, 30, 99]))) for i in range(30)]
    got = merge_positions(spark.createDataFrame(rows, "execution_id string, merge_at timestamp")).collect()
    order = sorted((at, run) for run, at in rows)
    assert {r["execution_id"]: r["merge_order"] for r in got} == {run: i for i, (_, run) in enumerate(order, 1)}
