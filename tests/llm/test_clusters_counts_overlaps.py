"""Clusters, cached token counts and filter overlaps against plain loops, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial, floor, inf, isfinite, nan

import pytest

from pricetrail.llm.clustering import BLOCK_ROWS, cluster_vectors
from pricetrail.llm.filter_audit import audit_filters, shapley_weights
from pricetrail.llm.token_counts import Tokenizer, count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_clusters(rows, k, rounds, dims, seed):
    kept = [
        (i, [floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and isfinite(x) for x in v)
    ]

    def name(row):
        return hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]

    centroids = [v for _, v in sorted(kept, key=name)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return Counter((i, *reversed(nearest(v))) for i, v in kept), centroids


VECTORS = "vec_id long, embedding array<double>, id int, v string, cluster string, distance int"


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) + i % 3 for _ in range(5)]) for i in range(60)]
    rows += [(60, None), (61, [0.5] * 4), (62, [0.1, None, 0.1, 0.1, 0.1]), (63, [nan] * 5), (64, [inf, 0.0, 0.0, 0.0, 0.0])]
    rows += [(7, rows[7][1])] * 30 + [(None, [2.5] * 5), (-5, [-0.0001] * 5), (66, rows[8][1])]
    df = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], VECTORS)
    want, centroids = plain_clusters(rows, 4, 3, 5, seed=9)
    for parts in (1, 7):
        got = cluster_vectors(df.repartition(parts), k=4, rounds=3, dims=5, seed=9)
        assert Counter(tuple(r) for r in got.vectors.collect()) == want
        assert got.centroids.tolist() == centroids


def test_equal_vectors_leave_centroids_without_members(spark):
    df = spark.range(BLOCK_ROWS + 10).selectExpr("id as vec_id", "array(0.25D, 0.5D) as embedding")
    got = cluster_vectors(df.coalesce(1), k=3, rounds=2, dims=2)
    assert got.vectors.groupBy("cluster", "distance").count().collect() == [(0, 0, BLOCK_ROWS + 10)]
    assert got.centroids.tolist() == [[256, 512]] * 3


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<double>")
    assert cluster_vectors(one, k=8, rounds=2, dims=1).vectors.collect() == [(1, 0, 0)]
    assert cluster_vectors(one, k=8, rounds=2, dims=2).vectors.collect() == []


DOCS = "doc_id long, text string, source string, id int, digest string, n_tokens int, part string, mask int"


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, sources[i % len(sources)], 1, "x", 2, "y", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library_and_are_encoded_once(spark, tmp_path, monkeypatch, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer, cache = Tokenizer(path), str(tmp_path / "counts")
    texts = ["Hello  world", None, "", "é漢字 \n\t", "a<|endoftext|>b</s>", "long " * 50_000, "Hello  world", "x" * 3000]
    count = tokenizer.counter()
    want = {i: (len((t or "").encode()), count([t or ""])[0]) for i, t in enumerate(texts)}

    def counted(part):
        return {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(documents(spark, part), tokenizer, cache).collect()}

    assert counted(texts[:4]) == {i: want[i] for i in range(4)}
    assert counted(texts) == want
    assert counted([]) == {}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})
    # Another release of the tokenizer shares nothing with the stored counts.
    monkeypatch.setattr(Tokenizer, "version", "next")
    assert counted(texts[:1]) == {0: want[0]}
    assert spark.read.parquet(cache).filter("version = 'next'").count() == 1


def test_shapley_weights_equal_the_average_over_all_orders():
    rng = random.Random(1)
    value = [0] + [rng.randint(0, 50) for _ in range(15)]
    want = [Fraction(0)] * 4
    for order in permutations(range(4)):
        seen = 0
        for i in order:
            want[i] += Fraction(value[seen | 1 << i] - value[seen], factorial(4))
            seen |= 1 << i
    assert [sum(w * v for w, v in zip(row, value)) for row in shapley_weights(4)] == want


def test_filter_overlaps_equal_filtering_in_every_order(spark):
    long = " ".join(f"word{i}" for i in range(220))
    same, loud, sign = "word " * 220, long.upper(), long + " #"
    texts = [None, "", " \n", long, long, same, same.strip(), loud, sign, sign, "short #", "SHORT", long, same + "$", "a\x0b\x0bb"] * 2
    sources = ["a", None, "b", ""]
    docs = documents(spark, texts, sources)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(texts), 2)}
    rows = [(i, int(q), int(t), "x") for i, (q, t) in labels.items()] + [(1, None, None, "x"), (1, 0, 1, "x")]
    labels[1] = (False, True)

    first, failed = {}, []
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(set("#$%&*|") & set(text)),
            "E": first.setdefault(text, i) < i,
        }
        failed.append((sources[i % 4] or "", {f for f, is_failed in tests.items() if is_failed}, *labels.get(i, (False, False))))
    assert {f for _, fails, *_ in failed for f in fails} == set("ABCDE")

    want = set()
    for part in ("", "a", "b"):
        mine = [f[1:] for f in failed if f[0] == part]
        steps, share = [], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                share[letter] += len(gone)
                redundant = sum(letter in d[0] for d in mine) - len(gone)
                alone = sum(d[0] == {letter} for d in mine)
                lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
                steps.append(("".join(order), step, len(left), len(gone), redundant, alone, *lost))
        want |= {(part, *s, share[s[0][s[1] - 1]]) for s in steps}
    got = audit_filters(docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int, id string")).collect()
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == want
    assert audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
