"""One job per operator over the tables `documents`, `pages`, `labels` and `embeddings`."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import decode, encode, read_ranks
from pricetrail.llm.clustering import cluster_vectors
from pricetrail.llm.exact_dedup import dedupe_exact
from pricetrail.llm.filter_audit import audit_filters
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_dedup import near_duplicates
from pricetrail.llm.personal_data import find_personal_data
from pricetrail.llm.secrets import KINDS, find_secrets
from pricetrail.llm.substring_dedup import remove_repeated_passages
from pricetrail.llm.token_counts import Tokenizer, count_tokens
from pricetrail.llm.toxicity import learn_toxicity, score_toxicity
from pricetrail.llm.url_rules import apply_url_rules
from pricetrail.session import new_output_path, prepare


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def file_position():
    """Where a row of a file table lies: file and row number."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another, and which copy stays."""
    found = dedupe_exact(table(spark, tables_dir, "documents"), locator=file_position())
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in order of their names, null last, repeating `cycle`."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.row_number().over(order) - 1) % len(cycle) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of weighted sources as large as the corpus."""
    docs = table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, source_weights(docs))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times"
    )


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the host and path rules let in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(table(spark, tables_dir, "pages"), rules)


def span_list(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold secrets, plainly or in nested encodings."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))

    def order(a: Column, b: Column) -> Column:
        by_kind = F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(by_kind).cast("int")

    spans = F.array_sort(F.concat("plain", "hidden"), order)
    return found.select(
        "doc_id",
        *(count_kind(F.col("plain"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks()
    coded = decode(encode(table(spark, tables_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels that are not held out."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of what is left."""
    found = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data or terms that reveal it."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.concat("base", "terms")).alias("spans"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are the same but for a few words."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=3, percent=90)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with how tight each is and a digest of its centroid."""
    found = cluster_vectors(table(spark, tables_dir, "embeddings"), k=8, rounds=10, dims=64, seed=3)
    names = [
        (i, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for i, centroid in enumerate(found.centroids)
    ]
    inertia = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per centroid.
    clusters = inertia.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster").withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())
    )
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether that is more than 512.

    Give the same `cache` folder again to encode only texts that are new since; without one,
    counting starts afresh.
    """
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer, cache or new_output_path(spark, "llm/token_cache"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of applying them."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
