"""Landed offer batches: contract check, typed load and whole-batch acceptance.

A batch is all landed rows of one `execution_id`. It is accepted only when every
row passes the staged contract; a rejected batch is quarantined whole, with the
problem of each failing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions.columns import utc_date
from pricetrail.operators.common import broadcast_if_small

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# ISO-8601 date and time, with an optional zone (Z or +hh:mm / -hh:mm).
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _money_ok(col: str) -> F.Column:
    c = F.col(col)
    return c.rlike(PLAIN_DECIMAL) & c.try_cast(schemas.MONEY).isNotNull()


def offer_problem() -> F.Column:
    """The first failing check of a landed row, or null when the row passes."""
    ts = F.col("collected_at")
    checks = [(F.col(c).isNull(), f"missing:{c}") for c in schemas.REQUIRED_OFFER_COLUMNS]
    checks += [
        (~_money_ok("price"), "bad_value:price"),
        (F.col("original_price").isNotNull() & ~_money_ok("original_price"), "bad_value:original_price"),
        (~ts.rlike(ISO_DATETIME) | ts.try_cast("timestamp").isNull(), "bad_value:collected_at"),
        (~ts.rlike(HAS_ZONE), "no_zone"),
    ]
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def check_offer_contract(staged: DataFrame) -> DataFrame:
    """Every landed row with `ok` and the name of its first failing check."""
    problem = offer_problem()
    return staged.select(
        "execution_id",
        "dedupe_key",
        "collected_at",
        problem.isNull().alias("ok"),
        problem.alias("problem"),
    )


def with_problem(staged: DataFrame) -> DataFrame:
    return staged.withColumn("problem", offer_problem())


def batch_verdicts(checked: DataFrame) -> DataFrame:
    """One row per batch: its row count and whether every row passed."""
    return checked.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.bool_and(F.col("problem").isNull()).alias("accepted"),
    )


def typed_offers(staged: DataFrame) -> DataFrame:
    """Landed text rows as typed offers: exact money, zone-aware instants (offset applied)."""
    cols = []
    for f in schemas.OFFERS.fields:
        if f.name in ("price", "original_price"):
            cols.append(F.col(f.name).cast(schemas.MONEY).alias(f.name))
        elif f.name == "collected_at":
            cols.append(F.col(f.name).cast("timestamp").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return staged.select(cols)


class Landing:
    """Contract check and acceptance of landed batches, computed once and reused."""

    def __init__(self, staged_text: DataFrame):
        self.checked = with_problem(staged_text)
        self.verdicts = batch_verdicts(self.checked)

    def _flags(self) -> DataFrame:
        return broadcast_if_small(self.verdicts.select("execution_id", "accepted"))

    def accepted_rows(self) -> DataFrame:
        """Typed rows of accepted batches, repeats included."""
        ok = self.checked.join(self._flags(), "execution_id").where(F.col("accepted"))
        return typed_offers(ok)

    def rejected_rows(self) -> DataFrame:
        """Rows of rejected batches with their problem (null for rows that passed)."""
        bad = self.checked.join(self._flags(), "execution_id").where(~F.col("accepted"))
        return bad.select(*schemas.OFFER_COLUMNS, "problem")

    def quarantine(self, path: str) -> str:
        self.rejected_rows().write.mode("errorifexists").parquet(path)
        return path


def batch_merge_times(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge time of each accepted batch: the request's merge_at, else its latest collected_at."""
    latest = accepted.groupBy("execution_id").agg(F.max("collected_at").alias("_latest"))
    req = requests.select("execution_id", F.col("merge_at").alias("_req_merge"))
    joined = latest.join(broadcast_if_small(req), "execution_id", "left")
    return joined.select(
        "execution_id", F.coalesce("_req_merge", "_latest").alias("merge_at")
    )


def merge_positions(times: DataFrame) -> DataFrame:
    """1-based position of each batch in merge order.

    Batches are numbered within their day, after the counts of all earlier days.
    """
    dated = times.withColumn("_day", utc_date("merge_at"))
    by_day = dated.groupBy("_day").agg(F.count("*").alias("_n"))  # one row a day
    earlier = by_day.select("_day", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_earlier"))
    in_day = F.row_number().over(Window.partitionBy("_day").orderBy("merge_at", "execution_id"))
    return dated.join(F.broadcast(earlier), "_day").select(*times.columns, (F.col("_earlier") + in_day).cast("int").alias("merge_order"))


def landing_quality_report(staged_text: DataFrame) -> DataFrame:
    """Per batch and problem (`ok` for passing rows): rows, and whether the batch is accepted."""
    checked = with_problem(staged_text)
    per = checked.groupBy("execution_id", F.coalesce("problem", F.lit("ok")).alias("problem")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    accepted = F.bool_and(F.col("problem") == "ok").over(Window.partitionBy("execution_id"))
    return per.withColumn("accepted", accepted).select("execution_id", "problem", "rows", "accepted")
