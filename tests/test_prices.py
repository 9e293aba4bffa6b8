"""Price courses and claimed discounts against plain loops; layout monitoring on small rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pricetrail.operators.runs import monitor_card_fields
from pricetrail.schemas import CARD_FIELDS

START = dt.datetime(2026, 3, 1, 22)


def made_up_sightings(n=600):
    rng = random.Random(5)
    rows = [
        (rng.choice(["MLB1", "MLB1", "MLB1", "MLB-200000", "MLB3"]), Decimal(rng.choice([90, 100, 110])), START + dt.timedelta(hours=rng.randrange(200)))
        for _ in range(n)
    ]
    return rows + rows[:50] + [("MLB4", None, START), (None, Decimal(5), START)]


SIGHTING = "item_id string, price decimal(18,2), collected_at timestamp"


def made_up_titles(n, vocabulary, lengths):
    rng = random.Random(9)
    return {tuple(sorted(rng.sample([f"w{i:02}" for i in range(vocabulary)], rng.choice(lengths)))) for _ in range(n)}


def test_missing_fields_are_compared_with_the_day_before(spark):
    pages = spark.createDataFrame(
        [(1, "feed", START), (2, "feed", START), (3, "feed", START + dt.timedelta(days=3)), (4, "other", START)],
        "capture_id long, source string, collected_at timestamp",
    )
    cards = spark.createDataFrame(
        [(1, "feed", START, "a"), (1, "feed", START, ""), (3, "feed", START + dt.timedelta(days=3), None)],
        "capture_id long, source string, collected_at timestamp, title string",
    )
    cards = cards.select("*", *[F.lit("x").alias(f) for f in CARD_FIELDS if f != "title"])
    found = monitor_card_fields(pages, cards).collect()
    got = {(r["source"], r["day"].day, r["field"]): tuple(r)[3:] for r in found if r["field"] in ("card", "title")}
    assert got == {
        ("feed", 1, "card"): (2, 1, 0.5, None), ("feed", 1, "title"): (2, 1, 0.5, None), ("other", 1, "card"): (1, 1, 1.0, None),
        ("feed", 4, "card"): (1, 0, 0.0, 0.5), ("feed", 4, "title"): (1, 1, 1.0, 0.5),
    }
    assert len(found) == 3 + 2 * len(CARD_FIELDS)
