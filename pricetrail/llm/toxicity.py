"""Toxicity by class-conditional language models with shared backoff counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle
from pricetrail.llm.words import Words, find_words, lookup, per_text, signed
from pricetrail.session import ship_package

#: Labelled documents used to learn the models, half of each class where there are enough.
TRAINING_ROWS = 8000
#: An expression needs this many labelled texts; fewer cannot differ beyond chance.
LEAST_TEXTS = 3
#: Standard errors taken off a class's departure from the shared share.
DISCOUNT = 4.0


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the expressions on which the two class models differ."""

    names: np.ndarray  # sorted hashes of words and word pairs
    ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratio(self, words: Words) -> np.ndarray:
        """Each text's log-likelihood ratio, toxic against ordinary, per word.

        A word counts by the pair it ends, or else backs off to the word alone.
        """
        single, pair = (lookup(self.names, names) for names in expressions(words))
        best = np.where(pair >= 0, pair, single)
        values = np.where(best >= 0, np.append(self.ratios, 0.0)[best], 0.0)
        return per_text(words.first, values) / np.maximum(np.diff(words.first), 1)

    def score(self, ratio: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * ratio + self.offset, -30, 30)))


def expressions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The names of each word and of the pair it ends (0 for a text's first word)."""
    pair = np.zeros(len(words.hash), np.uint64)
    pair[1:] = words.windows(2)
    pair[words.first[:-1][np.diff(words.first) > 0]] = 0
    return words.windows(1), pair


def _texts_with(words: Words, known: np.ndarray | None = None) -> np.ndarray:
    """Names (or their places in `known`) of each text's distinct expressions, texts one after the other."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    names = np.concatenate(expressions(words))
    text = np.concatenate([text, text])
    keep = names != 0
    if known is not None:
        names = lookup(known, names)
        keep &= names >= 0
    pairs = np.zeros(int(keep.sum()), [("text", np.int32), ("name", names.dtype)])
    pairs["text"], pairs["name"] = text[keep], names[keep]
    order = np.lexsort((pairs["name"], pairs["text"]))
    pairs = pairs[order]
    return pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]


def _label_counts(batches):
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for words in find_words(batch.column("text"), lower=True):
            found = _texts_with(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.ascontiguousarray(found["name"]))), pa.array(toxic[words.rows][found["text"]].astype(np.int64))],
                ["name", "toxic"],
            )


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn from the documents that `labels` marks as `toxic` (1) or not (0).

    At most `rows` labelled documents are used, chosen by a hash of their ids, equal
    texts once; of these a quarter only sets the scale of the scores. Nulls in `toxic` are ignored.
    With one class missing every text gets the same score, the class's share.

    For each word and pair of words, the share of a class's texts that hold it is
    the share in all documents plus the class's departure from it, with a discount
    for chance. Expressions too rare to tell therefore have the shared share in
    both classes and say nothing. The shared counts cover every document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    order = F.xxhash64(F.lit("toxicity"), F.col(id_col))
    chosen = [labels.filter(F.col("toxic") == c).select(id_col, "toxic").orderBy(order).limit(rows // 2) for c in (1, 0)]
    shares = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(max(shares or 0.0, 1e-3), 1 - 1e-3)
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample = settle(sample.select("text", "toxic", held.alias("held")).distinct(), "toxicity_sample")
    learning = sample.filter("not held")
    sizes = {r["toxic"]: r["n"] for r in learning.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    flat = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, float(np.log(prior / (1 - prior))))
    if len(sizes) < 2:
        return flat

    counts = (
        learning.select("text", "toxic")
        .mapInArrow(_label_counts, "name long, toxic long")
        .groupBy("name")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
        .filter(F.col("toxic") + F.col("ordinary") >= LEAST_TEXTS)
        .toArrow()
    )
    names = counts.column("name").to_numpy().view(np.uint64)
    order = np.argsort(names)
    names = names[order]
    shared = spark.sparkContext.broadcast(names)

    def all_counts(batches):
        known, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for words in find_words(batch.column(0), lower=True):
                total += np.bincount(_texts_with(words, known)["name"], minlength=len(known))
        at = np.flatnonzero(total)
        for i in range(0, len(at), 100_000):
            part = at[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["at", "texts"])

    everywhere = docs.select(text_col).mapInArrow(all_counts, "at long, texts long").groupBy("at").agg(F.sum("texts").alias("texts")).toArrow()
    texts = np.zeros(len(names))
    texts[everywhere.column("at").to_numpy()] = everywhere.column("texts").to_numpy()
    common = (texts + 0.5) / (docs.count() + 1)

    def smoothed(column: str, size: int) -> np.ndarray:
        own = counts.column(column).to_numpy()[order] / size - common
        chance = DISCOUNT * np.sqrt(np.maximum(common, 1 / size) / size)
        return common + np.sign(own) * np.maximum(np.abs(own) - chance, 0)

    ratios = np.log(smoothed("toxic", sizes[1])) - np.log(smoothed("ordinary", sizes[0]))
    telling = np.abs(ratios) > 1e-9
    model = ToxicityModel(names[telling], ratios[telling])
    held = log_ratios(sample.filter("held"), model, ["toxic"], "text").select("ratio", "toxic").toArrow()
    model.slope, model.offset = _scale(held.column("ratio").to_numpy(), held.column("toxic").to_numpy(), prior)
    return model


def _scale(ratio: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic fit of the label on the ratio, by Newton steps with a weak pull towards a flat curve."""
    if len(set(toxic.tolist())) < 2:
        return 100.0, float(np.log(prior / (1 - prior)))
    x = np.stack([ratio * 100, np.ones(len(ratio))], 1)
    weight = np.where(toxic == 1, prior / max(toxic.mean(), 1e-9), (1 - prior) / max(1 - toxic.mean(), 1e-9))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - np.array([0.02, 0.0]) * fit
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.02, 1e-6])
        fit = fit + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0] * 100), float(fit[1])


def log_ratios(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            ratio = [shared.value.ratio(words) for words in find_words(batch.column(batch.num_columns - 1), lower=True)]
            ratio = np.concatenate(ratio) if ratio else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ratio)], [*batch.schema.names[:-1], "ratio"])

    rows = docs.select(*keep, F.col(text_col).alias("text_to_score"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{fields}, ratio double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A toxicity `score` from 0 to 1 for every whole text, one row per input row with the id.

    An empty or null text has no evidence and gets the score of an undecided text.
    Repeated rows are scored alike; an empty input gives an empty result; other
    columns are never looked at.
    """
    ship_package(docs.sparkSession)
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("ratio") + F.lit(model.offset))))
    return log_ratios(docs, model, [id_col], text_col).select(id_col, score.alias("score"), "ratio")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, unchanged."""
    ship_package(docs.sparkSession)
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("ratio") + F.lit(model.offset))))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))  # names of `docs` may clash with ours
    return log_ratios(rows, model, ["row"], "text").filter(score < threshold).select("row.*")
