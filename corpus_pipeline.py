"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes `(spark, docs, tables_dir)` and returns what is left of `docs`,
with the same columns, whatever their names; the last returns token ids. `run` writes every stage's
result to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import encode, read_ranks
from pricetrail.llm.exact_dedup import dedupe_exact
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_dedup import near_duplicates
from pricetrail.llm.queries import file_position, held_out, source_weights, table
from pricetrail.llm.storage import settle
from pricetrail.llm.toxicity import drop_toxic, learn_toxicity
from pricetrail.session import prepare


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as the labels in use mark them."""
    labels = table(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    return drop_toxic(docs, learn_toxicity(docs, labels))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the largest id."""
    copies = dedupe_exact(docs, locator=file_position()).filter(~F.col("kept")).select(F.col("doc_id").alias("id"), "at")
    placed = docs.select(F.struct("*").alias("row"), file_position().alias("place"))
    is_copy = (F.col("row.doc_id") == F.col("id")) & (F.col("place") == F.col("at"))
    return placed.join(copies, is_copy, "left_anti").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by nearly equal texts, keep the one with the smallest id."""
    copies = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    times = mix_sources(docs, source_weights(docs)).filter("times > 0").select(F.col("doc_id").alias("id"), "times")
    drawn = docs.select(F.struct("*").alias("row")).join(times, F.col("row.doc_id") == F.col("id"))
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs, read_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", keep_civil),
    ("exact dedup", keep_one_of_equal),
    ("near dedup", keep_one_of_similar),
    ("source mix", mix),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    prepare(spark)
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
