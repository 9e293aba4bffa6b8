"""Personal data, and the terms that give it away, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle

_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Each pattern starts only where its run of characters does, or where the last match
#: ended, and repeats single characters only: long runs take neither quadratic time nor stack.
PATTERNS = {
    # local@label.label...
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?=\.{_LABEL})[A-Za-z0-9.-]+?(?!{_LABEL}|\.{_LABEL})",
    # four dotted numbers
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # 13 to 19 digits with single spaces or hyphens between them
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    # an international number
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPACE = r"[\x20\x09-\x0D]"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"

#: Share of a value's information that a term may disclose.
DISCLOSURE = 0.8
#: How many telling terms of a whole corpus may be due to chance, on average.
CHANCE = 0.01


def find_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches with their places in code points: between them lie the pieces of a split."""
    pattern = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))

    found = F.aggregate(gaps, start, step, lambda done: F.filter(done["spans"], lambda s: s["value"].isNotNull()))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """From the right, every second digit counts double, as the sum of its digits; the total ends in 0."""
    back = F.reverse(number)
    place = F.sequence(F.lit(1), F.length(number))

    def worth(i: Column) -> Column:
        digit = F.substr(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(place, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.regexp_like(value, F.lit(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")),
    "card": lambda value: passes_luhn(digits(value)),
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def personal_data(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers of a text, by kind, then start."""

    def of(kind: str) -> Column:
        return F.filter(find_spans(text, PATTERNS[kind], kind), lambda s: CHECKS[kind](s["value"]))

    return F.concat(*map(of, PATTERNS))


def distinct_words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(text, SPACE)), "")


def any_word(words: Column) -> Column:
    """A pattern for each of the words where it stands alone."""
    quoted = F.transform(words, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    edge = SPACE.replace("[", "[^")
    return F.concat(F.lit(f"(?<!{edge})(?:"), F.array_join(quoted, "|"), F.lit(f")(?!{edge})"))


def telling_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of `value` and `term` where a text that holds the term gives the value away.

    `docs` has each `text` with its `digest`; `found` has each digest with the text's
    personal data (`base`), and the text if there is any.

    A term discloses as much of a value as the two share information: the logarithm
    of how much more often texts hold both than they would by chance. It is telling
    when that is at least DISCLOSURE of the value's own information, and when
    chance would hardly bring the two together so often, given how frequent each
    is and how many pairs there are to try. Equal texts count once. Nearly equal
    ones count each, so what only they say tells of the values in them.
    """
    held = found.select("digest", F.explode(F.array_distinct("base.value")).alias("value")).distinct()
    # A single text shows no link: all its rare words meet the value once.
    values = settle(held.groupBy("value").agg(F.count("*").alias("value_texts")).filter("value_texts > 1"), "values")
    by_text = held.join(values, "value", "left_semi").groupBy("digest").agg(F.collect_list("value").alias("values"))
    together = (
        found.filter("text is not null")
        .select("digest", "text")
        .join(by_text, "digest")
        .dropDuplicates(["digest"])
        .select("values", F.explode(distinct_words(F.col("text"))).alias("term"))
        .select("term", F.explode("values").alias("value"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("both"))
    )
    together = settle(together.filter("both > 1 and term <> value"), "term_pairs")
    words = docs.select("digest", F.explode(distinct_words(F.col("text"))).alias("term"))
    terms = words.join(together.select("term").distinct(), "term", "left_semi").distinct()
    terms = terms.groupBy("term").agg(F.count("*").alias("term_texts"))

    n_values = values.count()
    texts = float(found.select("digest").distinct().count())
    n_terms = words.agg(F.approx_count_distinct("term")).first()[0] if n_values else 0
    own = F.log(texts / F.col("value_texts"))
    shared = F.log(F.col("both") * texts / (F.col("term_texts") * F.col("value_texts")))
    # Chernoff's bound on the probability of so many common texts, as a negative logarithm.
    part, usual = F.col("both") / F.col("value_texts"), F.col("term_texts") / texts
    others = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - usual))).otherwise(0.0)
    surprise = F.col("value_texts") * (part * F.log(part / usual) + others)
    tries = F.log(F.lit(max(n_values * n_terms, 1) / CHANCE))
    linked = together.join(values, "value").join(terms, "term")
    return linked.filter((own > 0) & (shared >= DISCLOSURE * own) & (surprise >= tries)).select("value", "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, and of terms that reveal it.

    Returns one row per input row: the id, `base` (spans of kind email, ip, card and
    phone) and `terms` (kind term). Spans have `start` and `end` in code points, end
    exclusive, and `value`. A term that reveals a value is marked wherever it stands,
    also in texts without the value, but not inside `base` spans.

    A null text counts as empty and has no spans. Rows that repeat an id are taken
    to repeat its text; rows without an id get no `terms`. An empty input gives an
    empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    hit = rows.withColumn("base", personal_data(F.col("text")))
    found = settle(hit.withColumn("text", F.when(F.size("base") > 0, F.col("text"))), "personal_data")
    telling = settle(telling_terms(rows, found).select("term").distinct(), "telling_terms")

    marked = (
        rows.select("id", F.explode(distinct_words(F.col("text"))).alias("term"))
        .join(telling, "term", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("term").alias("words"))
    )
    terms = rows.join(marked, "id").dropDuplicates(["id"])
    terms = terms.select("id", find_spans(F.col("text"), any_word(F.col("words")), "term").alias("terms"))

    def apart(term: Column) -> Column:
        return ~F.exists("base", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))

    return found.select("id", "base").join(terms, "id", "left").select(
        F.col("id").alias(id_col), "base", F.coalesce(F.filter("terms", apart), F.array().cast(SPANS)).alias("terms")
    )


def sanitise(text: Column, spans: Column) -> Column:
    """The text with data replaced by its kind in brackets and telling terms removed.

    Where spans overlap, the one that starts first stands for both.
    """
    ordered = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        plain = F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.concat(done["out"], plain, F.when(s["start"] >= done["at"], label).otherwise(""))
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"), new.alias("out"))

    return F.aggregate(ordered, begin, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
