"""The price history on disk: Parquet partitioned by the UTC date of collection.

Within each date, files are sorted by `dedupe_key`, so a key lookup reads few
row groups. A path that was never written reads as an empty history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.columns import utc_date
from pricetrail.session import path_exists


def history_columns(df: DataFrame) -> DataFrame:
    """Project to the 20 history columns, in stored order, with their exact types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields]
    )


def with_collected_date(df: DataFrame) -> DataFrame:
    return df.withColumn("collected_date", utc_date("collected_at"))


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.HISTORY)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history written by `write_history` (or any Parquet of its 20 columns)."""
    if not path_exists(spark, path):
        return empty_history(spark)
    return history_columns(spark.read.schema(schemas.HISTORY).parquet(path))


def write_history(history: DataFrame, path: str) -> str:
    """Write partitioned by `collected_date`, each file sorted by `dedupe_key`.

    Rows are rebalanced on the date first: adaptive execution splits a date
    holding a large share of the rows over several tasks and packs small dates
    together, from measured shuffle sizes (no sampling pass), so files come out
    evenly sized.
    """
    out = history_columns(history)
    (
        out.hint("rebalance", "collected_date")
        .sortWithinPartitions("collected_date", "dedupe_key")
        .write.mode("errorifexists")
        .partitionBy("collected_date")
        .parquet(path)
    )
    return path


def write_and_reload(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Persist a new history to a fresh path and return it read back (lineage cut)."""
    write_history(history, path)
    return read_history(spark, path)
