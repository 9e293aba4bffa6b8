"""How text filters overlap: what each removes alone, after others, and by its fair share.

One pass names the filters that every document fails. The sizes of these groups
tell what any set of filters (a coalition) removes together, from which every
order of applying them follows without filtering again.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "[^A-Z]+"
SIGNS = "[#$%&*|]"


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: what fails each. Needs `words` beside the text."""
    n_words = F.when(F.btrim(text, F.lit(SPACES)) == "", 0).otherwise(F.size("words"))
    distinct = F.size(F.array_distinct("words"))
    return {
        "A": n_words < 200,
        "B": (n_words > 0) & (100 * distinct < 50 * n_words),
        "C": 100 * F.length(F.regexp_replace(text, CAPITALS, "")) > 2 * F.length(text),
        "D": text.rlike(SIGNS),
    }


def shapley_weights(n: int) -> list[list[Fraction]]:
    """How much each coalition's value counts for each player's Shapley value.

    Shapley values are the additive model of a game that fits the values v(S) of all coalitions best
    by least squares, where a coalition of s players weighs (n-1) / (C(n,s) s (n-s)) and the model
    must meet v(all) exactly. The normal equations are solved once, in rationals,
    for all v at the same time: row `i` times v gives player i's value. Coalitions are
    numbered by their players' bits, and v of the empty one is 0.
    """
    everyone = (1 << n) - 1
    # Unknowns: n values and the multiplier of the efficiency constraint; one right side per coalition.
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for coalition in range(1, everyone):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][n + 1 + coalition] += weight
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1 :] for row in rows[:n]]


def audit_overlaps(failed: DataFrame, letters: str) -> DataFrame:
    """Each order of applying filters, step by step, from the filters that each document fails.

    `failed` has `part`, `mask` (bit i: fails filter i of `letters`), `good` and `toxic`. Returns a row per
    part, `filter_order` and `step`: documents `kept` after it, `removed` in it, `redundant`
    (failing its filter, but removed earlier), `unique_fails` (failing only its filter), `good_lost` and
    `toxic_lost` in it, and `shapley`, the filter's removals summed over all orders.
    """
    n = len(letters)
    coalitions = range(1 << n)
    groups = failed.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # What a coalition removes: documents that fail at least one of its filters.
    removes = [F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(s) > 0, F.col(c)).otherwise(0)) for s in coalitions)) for c in ("n", "good", "toxic")]
    alone = F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(n)))
    parts = groups.groupBy("part").agg(
        F.sum("n").alias("documents"), *(c.alias(name) for c, name in zip(removes, ("all", "good", "toxic"))), alone.alias("alone")
    )
    weights = [[int(factorial(n) * w) for w in row] for row in shapley_weights(n)]
    shares = [sum((F.col("all")[s] * w for s, w in enumerate(row) if w), F.lit(0)) for row in weights]
    parts = parts.withColumn("shares", F.array(*shares))

    orders = " ".join(map("".join, permutations(letters)))
    every = parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(n)))
    )
    # The coalitions before and after a step: the filters that stand left of it in the order.
    bits = [F.when(F.instr("filter_order", letter) <= F.col("step"), 1 << i).otherwise(0) for i, letter in enumerate(letters)]
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    every = every.withColumn("filter", F.instr(F.lit(letters), letter) - 1).withColumn("after", sum(bits, F.lit(0)))
    only = F.expr("shiftleft(1, filter)")
    every = every.withColumn("before", F.col("after") - only)

    def lost(column: str) -> Column:
        return F.col(column)[F.col("after")] - F.col(column)[F.col("before")]

    return every.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.col("all")[F.col("after")]).alias("kept"),
        lost("all").alias("removed"),
        (F.col("all")[only] - lost("all")).alias("redundant"),
        F.col("alone")[F.col("filter")].alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shares")[F.col("filter")].alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How five filters overlap on the documents of each part, in every order; see `audit_overlaps`.

    What fails: A, fewer than 200 words; B, under half of the words distinct; C, more than 2% capitals;
    D, any of the signs # $ % & * |; E, a text that a document with a smaller id also has, in whatever part.

    A null text counts as empty and a null part as the empty string. Of rows repeating both id and text,
    none is a copy of the other; a row without an id is never one. `labels` gives `quality` and
    `toxic` by id; documents without labels are neither good nor toxic, and of
    repeated labels any 1 counts. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.split(F.btrim("text", F.lit(SPACES)), f"[{SPACES}]+"))
    own = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures(F.col("text")).values())), F.lit(0))
    rows = settle(rows.select("id", "part", own.alias("own"), F.sha2("text", 256).alias("digest")), "filter_failures")

    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    marked = rows.join(firsts.select("digest", "first"), "digest", "left")
    copy = F.when(F.col("id") > F.col("first"), 1 << 4).otherwise(0)

    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    failed = marked.join(marks, "id", "left").select("part", (F.col("own") + copy).alias("mask"), "good", "toxic")
    return audit_overlaps(failed, "ABCDE")
