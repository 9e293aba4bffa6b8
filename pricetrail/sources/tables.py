"""Readers for the input tables, always with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages: one row per fetched page (a page landed twice repeats its row)."""
    return _read(spark, path, schemas.CAPTURES)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Collection requests: one row per requested run."""
    return _read(spark, path, schemas.COLLECT_REQUESTS)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CATEGORIES)


def read_staged_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed offer rows with money and times still as text."""
    return _read(spark, path, schemas.STAGED_TEXT)


class Tables:
    """The input tables of one folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def captures(self) -> DataFrame:
        return read_captures(self.spark, self.path("captures"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("collect_requests"))

    def categories(self) -> DataFrame:
        return read_categories(self.spark, self.path("categories"))

    def staged_text(self) -> DataFrame:
        return read_staged_text(self.spark, self.path("staged_offers"))

    def history(self) -> DataFrame:
        from pricetrail.sources.history_store import read_history

        return read_history(self.spark, self.path("price_history"))
