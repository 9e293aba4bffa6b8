"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.session import BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup side only after checking its size; otherwise leave it to a shuffle join.

    The check counts at most `max_rows + 1` rows, so it stays cheap on a large side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def neg_micros(col: str) -> F.Column:
    """Negated epoch microseconds: sorting it ascending sorts the time descending."""
    return F.lit(0) - F.unix_micros(F.col(col))


def to_micros(value) -> int | None:
    """Epoch microseconds of a time given as micros, an aware datetime or a naive UTC datetime."""
    from datetime import datetime, timezone

    if value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"unsupported time value: {value!r}")


def micros_lit(micros: int) -> F.Column:
    return F.timestamp_micros(F.lit(int(micros)))


def utc_date_of_micros(micros: int):
    from datetime import date, timedelta

    return date(1970, 1, 1) + timedelta(days=micros // 86_400_000_000)


def max_micros(df: DataFrame, col: str) -> int | None:
    """Greatest value of a timestamp column, as epoch microseconds."""
    return df.agg(F.max(F.unix_micros(F.col(col)))).first()[0]
