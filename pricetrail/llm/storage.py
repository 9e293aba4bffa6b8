"""Tables that cut a plan: written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.session import new_output_path


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared checkpoint folder and read it back.

    Later stages and retried tasks read the files, so nothing above is computed
    twice and a lost executor costs only its running tasks.
    """
    path = new_output_path(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
