"""Earlier prices, lasting shifts and sham discounts against plain loops, on sightings made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import pytest

from pricetrail.operators import price_courses

START = dt.datetime(2026, 3, 1, 22)
SIGHTING = "item_id string, price decimal(18,2), collected_at timestamp"


def made_up_sightings(n=500):
    rng = random.Random(3)
    rows = [
        (rng.choice(["MLB1", "MLB1", "MLB1", "MLB-2", "MLB3"]), Decimal(rng.choice([90, 100, 110, 120])), START + dt.timedelta(hours=rng.randrange(1500)))
        for _ in range(n)
    ]
    return rows + rows[:20]


def lowest_at(rows, item):
    found = {}
    for i, price, at in rows:
        if i == item:
            found[at] = min(price, found.get(at, price))
    return sorted(found.items())


def test_earlier_prices_are_those_of_the_latest_sighting(spark):
    rows = made_up_sightings()
    rng = random.Random(7)
    asked = [(item, at + dt.timedelta(days=rng.choice([0, 1, 7, 30]))) for item, _, at in rng.sample(rows, 80)]
    asked += [("MLB9", START), ("MLB1", START - dt.timedelta(days=1))] + asked[:5]

    def price_at(item, instant):
        return next((p for at, p in reversed(lowest_at(rows, item)) if at <= instant), None)

    want = [(f"r{n}", "k", i, at, Decimal(5), *(price_at(i, at - dt.timedelta(days=d)) for d in (1, 7, 30))) for n, (i, at) in enumerate(asked)]
    offers = spark.createDataFrame([w[:5] for w in want], "execution_id string, dedupe_key string, item_id string, collected_at timestamp, price decimal(18,2)")
    got = price_courses.price_as_of(offers, spark.createDataFrame(rows, SIGHTING))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len({w[5:] for w in want}) > 20


def every_split(course, shortest):
    """All ways to cut a course into long enough parts, with cost, number of parts and starts."""
    n, median = len(course), lambda x: sorted(x)[(len(x) - 1) // 2]
    for k in range(n // shortest + 1):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            starts = [0, *cuts]
            parts = [course[a:b] for a, b in zip(starts, [*cuts, n])]
            if min(map(len, parts)) >= shortest or not cuts:
                spread = sum(abs(x - median(p)) for p in parts for x in p)
                yield 4 * spread + len(parts) * median(course), len(parts), starts


@pytest.mark.parametrize("scale", [1, 10**15])
def test_level_splits_are_the_best_of_all(scale):
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(4, 14)
        amounts = [rng.choice([8, 9, 10, 14]) if rng.random() < 0.3 else (10 if i < n // 2 else 14) for i in range(n)]
        amounts = [a * scale for a in amounts]
        assert price_courses.split_levels(amounts, 3) == min(every_split(amounts, 3))[2]


def test_lasting_shifts_are_found_and_promotions_are_not(spark):
    lasting = [100] * 20 + [130] * 20
    promotion = [100] * 20 + [60] * 3 + [100] * 20
    rows = []
    for item, amounts in (("lasting", lasting), ("promotion", promotion), ("short", [100] * 6 + [200] * 7)):
        for day, amount in enumerate(amounts):
            at = START + dt.timedelta(days=day)
            rows += [(item, Decimal(amount), at), (item, Decimal(amount + 50), at + dt.timedelta(minutes=5))]
    got = price_courses.price_level_shifts(spark.createDataFrame(rows, SIGHTING)).collect()
    assert got == [("lasting", (START + dt.timedelta(days=20)).date(), Decimal(100), Decimal(130))]
    assert price_courses.price_level_shifts(spark.createDataFrame([], SIGHTING)).collect() == []
