"""Near copies among texts made from one template, which share most shingles without being similar."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricetrail.llm.near_dedup import PrefixJoin, near_duplicates, odd_slots, parity


def made_up_forms(n=60):
    """Texts of 40 words that differ in one word in the middle, and two that differ in the last word only."""
    words = [f"w{i}" for i in range(40)]
    forms = [" ".join([*words[:20], f"name{i}", *words[21:]]) for i in range(n)]
    return forms + [" ".join([*words[:20], "name0", *words[21:39], "end"])]


def test_members_of_a_group_meet_only_by_what_few_of_them_have(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_forms())), "doc_id long, text string")
    members = docs.select(F.lit(1).cast("long").alias("group"), F.lit(38).cast("long").alias("n"), F.col("doc_id").alias("id"), F.col("doc_id").alias("component"))
    pairs = PrefixJoin(docs, 3, 90, "doc_id", "text").same_group(members)
    assert [tuple(r) for r in pairs.collect()] == [(1, 0, 60)]
    found = near_duplicates(docs, 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 60 for i in range(61)}


def test_signatures_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    names = rng.integers(0, 1 << 63, 3000, np.uint64)
    for size, bits in ((100, 512), (900, 4096), (2000, 8192)):
        x, y = names[:size], names[size // 10 : size + 40]
        slots = odd_slots(pa.py_buffer(parity(x, bits).tobytes()), pa.py_buffer(parity(y, 2 * bits).tobytes()))
        assert 0.8 * (size // 10 + 40) <= slots <= size // 10 + 40
