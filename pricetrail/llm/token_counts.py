"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with one part per tokenizer version. A text is
known there by its digest, so moved, copied or renamed documents are found again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle
from pricetrail.llm.words import text_bytes, text_slices
from pricetrail.session import BROADCAST_MAX_ROWS, path_exists, ship_package

#: Text handed to the tokenizer at a time; a longer text is encoded alone.
ENCODE_BYTES = 1 << 19
CACHE = "version string, digest string, n_tokens long"


class Tokenizer:
    """A tokenizer file: `.json` for the library tokenizers, `.model` for sentencepiece."""

    def __init__(self, path: str):
        self.content = Path(path).read_bytes()
        self.library = {".json": "tokenizers", ".model": "sentencepiece"}[Path(path).suffix]

    @property
    def version(self) -> str:
        """Names the file's content and the library's release: either may change a count."""
        return hashlib.sha256(f"{self.library} {version(self.library)} ".encode() + self.content).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """A function from texts to their numbers of tokens, without any that the library adds."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        import tokenizers

        rules = tokenizers.Tokenizer.from_buffer(self.content)
        rules.no_truncation()
        rules.no_padding()
        return lambda texts: [len(e) for e in rules.encode_batch_fast(texts, add_special_tokens=False)]


def read_cache(docs: DataFrame, path: str, tokenizer_version: str) -> DataFrame:
    """Counts stored for a tokenizer version; two runs at once may have stored the same text."""
    spark = docs.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], "digest string, n_tokens long")
    stored = spark.read.schema(CACHE).parquet(path).filter(F.col("version") == tokenizer_version)
    return stored.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches):
        count_tokens = shared.value.counter()
        for batch in batches:
            _, at = text_bytes(batch.column(1))
            for rows in text_slices(at, ENCODE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                counts = pa.array(count_tokens(part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts], ["digest", "n_tokens"])

    return texts.mapInArrow(count, "digest string, n_tokens long")


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Each document's size in bytes and its number of tokens, by way of a cache.

    `cache` is a folder that all executors share; it is created if missing. Texts whose digest it
    holds for this tokenizer version are not encoded. Each other text is encoded
    once, however many documents hold it, and its count is appended. `normalise` may unite
    texts that the tokenizer treats alike, such as lower-casing for one that ignores case.

    Returns one row per input row: the id, `n_bytes` (UTF-8, before `normalise`), `n_tokens` and
    `digest`. A null text counts as empty, with no tokens. Null and repeated ids
    are passed on as they are, other columns ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = normalise(text)
    named = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(plain, 256).alias("digest")
    )
    named = settle(named, "text_digests")
    known = read_cache(docs, cache, tokenizer.version)
    misses = settle(named.select("digest").distinct().join(known, "digest", "left_anti"), "uncounted_texts")

    texts = docs.select(F.sha2(plain, 256).alias("digest"), plain.alias("text"))
    few = misses.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    if few:  # known texts need no shuffle then
        texts = texts.join(F.broadcast(misses), "digest", "left_semi")
    # Copies within a task are dropped before the shuffle, so a text held by very many documents stays cheap.
    texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
    if not few:
        texts = texts.join(misses, "digest", "left_semi")
    counted = _encode(texts, tokenizer).select(F.lit(tokenizer.version).alias("version"), "digest", "n_tokens")
    counted.write.mode("append").partitionBy("version").parquet(cache)

    counts = read_cache(docs, cache, tokenizer.version)
    return named.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens", "digest")
