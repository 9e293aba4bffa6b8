"""Exact deduplication with streaming state kept on disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle
from pricetrail.session import new_output_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def absorb(prints: DataFrame, work: str) -> DataFrame:
    """Stream fingerprint files into the state and return it: `digest`, `copies`, `keep`.

    `prints` was read from files and has `digest` and `place` (identifier and
    locator). The state holds one small row per digest, has no expiry and lives in
    RocksDB, so it may outgrow memory; its checkpoint under `work` lets a later
    call go on from where this one stopped. Each micro-batch writes the digests it
    touched to a folder of its own, and a batch that runs again replaces that folder.
    """
    spark = prints.sparkSession
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
        # With many partitions, space reserved for each store's logs would outweigh the state.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    folder = prints.inputFiles()[0].rpartition("/")[0]
    seen = (
        spark.readStream.schema(prints.schema)
        .parquet(folder)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("place").alias("keep"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/touched/batch_id={batch_id}")

    try:
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(publish)
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    touched = spark.read.schema(seen.schema).parquet(f"{work}/touched")
    newest = touched.groupBy("digest").agg(F.max(F.struct("copies", "keep")).alias("last"))
    return newest.select("digest", "last.copies", "last.keep")


def dedupe_exact(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    locator: Column | None = None,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Groups of documents with identical texts; the largest id of a group stays.

    Returns one row per input row: the id and locator (`at`), `keep_id` and `keep_at`
    (those of the row that stays), `group_size`, `kept`, and `digest`. `locator` says where
    a row's text lies, such as file and row number; it also settles ties between
    rows that repeat an id, so that just one of them stays. Without it the id
    serves, and rows repeating the staying id all count as kept.

    A null text counts as empty, and empty texts are copies of each other. An
    empty input gives an empty result. Other columns are ignored.

    Texts meet by digest in the streaming state. Where a digest has more than one
    row, the whole texts are grouped as well: texts that differ despite equal
    digests are told apart.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.col(id_col).alias("id"), (F.col(id_col) if locator is None else locator).alias("at"))
    named = docs.select(digest(text).alias("digest"), place.alias("place"), text.alias("text"))
    prints = settle(named.drop("text"), "fingerprints")
    if prints.isEmpty():
        state = prints.select("digest", F.lit(1).cast("long").alias("copies"), F.col("place").alias("keep"))
    else:
        state = settle(absorb(prints, new_output_path(spark, "llm/exact_dedup_state")), "exact_dedup_groups")

    hits = state.filter("copies > 1").select("digest")
    texts = named.join(hits, "digest", "left_semi").groupBy("digest", "text").agg(
        F.count("*").alias("copies"), F.max("place").alias("keep")
    )
    clashes = settle(texts.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1"), "digest_clashes")

    found = prints.join(state, "digest")
    if not clashes.isEmpty():
        told_apart = named.join(clashes, "digest", "left_semi").join(texts, ["digest", "text"]).drop("text")
        found = found.join(clashes, "digest", "left_anti").unionByName(told_apart)
    return found.select(
        F.col("place.id").alias(id_col),
        "place.at",
        F.col("keep.id").alias("keep_id"),
        F.col("keep.at").alias("keep_at"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"),
        "digest",
    )
