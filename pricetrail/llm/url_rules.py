"""URL filters: the longest rule for a page's host and path, by a sorted sweep."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.session import ship_package

#: Sorts after every character that a host's labels hold, so `key + END` ends a host's interval.
END = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by a dot: `com.example.www.`.

    All subdomains of a host then begin with its key, so they form one interval.
    """
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one part at a time, sorted by key, a rule before the pages of its host.

    `active` holds, from the widest host inwards, the hosts whose interval is open
    and their rules' paths; a page tests only those.
    """
    part, active = None, []
    for batch in batches:
        found = []
        pages = batch.column("rule_path").is_null()
        for now, key, rule_path, rule, verdict, path in zip(
            *(batch.column(c).to_pylist() for c in ("part", "key", "rule_path", "rule", "verdict", "path"))
        ):
            if now != part:
                part, active = now, []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if rule_path is not None:
                if not active or active[-1][0] != key:
                    active.append((key, {}))
                active[-1][1][rule_path] = (rule, verdict)
                continue
            best = None
            for _, paths in active:
                for prefix, what in _fitting(paths, path):
                    if best is None or len(what[0]) >= len(best[0]):
                        best = what
            found.append(best or (None, None))
        out = batch.filter(pages)
        columns = [out.column("page"), *(pa.array([f[i] for f in found], pa.string()) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["page", "rule", "verdict"])


def _fitting(paths: dict, path: str):
    """The rules whose path begins `path`; by its prefixes where there are many rules."""
    if len(paths) <= len(path):
        return [(p, w) for p, w in paths.items() if path.startswith(p)]
    return [(path[:n], paths[path[:n]]) for n in range(len(path) + 1) if path[:n] in paths]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    parts: int | None = None,
) -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    `rules` has `host`, `path` and `verdict`; a rule fits its host and all
    subdomains where the URL's path starts with the rule's. Of fitting rules the
    one with the most characters in host and path wins, of equally long ones that
    of the longer host. Returns one row per input row: the id, `host`, `path`,
    `rule` (null where none fits) and `verdict` (then `default`).

    A null URL, or one with no `://`, has an empty host and path and fits no rule.
    Repeated rows are judged each. Empty pages or rules are allowed. Other columns
    are ignored.

    Pages and rules meet in a range join: both are dealt to ranges of the sorted
    keys, a rule to every range that its host's interval touches, and each range
    is swept in order. Range bounds are drawn from a fixed-size sample of keys that
    include the path, so one host with most pages is spread over many ranges.
    """
    spark = pages.sparkSession
    ship_package(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("key", host_key(F.col("host")))
    place = F.concat("key", F.lit(" "), "path", F.lit(" "), F.hex(F.xxhash64("id")))
    drawn = judged.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(parts * 50)
    sample = sorted(r["place"] for r in drawn.collect())
    bounds = [sample[i * len(sample) // parts] for i in range(1, parts)] if sample else []

    def range_of(place: Column) -> Column:
        return F.udf(lambda p: bisect_right(bounds, p), "int", useArrow=True)(place)

    intervals = rules.select(
        host_key(F.col("host")).alias("key"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    intervals = intervals.withColumn(
        "part", F.explode(F.sequence(range_of(F.col("key")), range_of(F.concat("key", F.lit(END)))))
    )
    rows = judged.select(
        range_of(place).alias("part"), "key", "path", F.struct("id", "host", "path").alias("page")
    ).unionByName(intervals, allowMissingColumns=True)
    swept = (
        rows.repartition(parts, "part")
        .sortWithinPartitions("part", "key", F.col("rule_path").isNull())
        .mapInArrow(_sweep, rows.select("page", "rule", "verdict").schema)
    )
    return swept.select(
        F.col("page.id").alias(id_col), "page.host", "page.path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
