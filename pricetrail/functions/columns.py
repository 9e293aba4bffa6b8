"""Column expressions for the offer rules. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail import site
from pricetrail.schemas import MONEY



def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: str | Column) -> Column:
    """Remove Unicode white space (no-break spaces and line breaks included) at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def parse_money(fraction: str | Column, cents: str | Column) -> Column:
    """Brazilian price text to decimal(18,2).

    The integer part is the ASCII digits of the fraction text; no digit gives null.
    The cents are the ASCII digits of the cents text, `00` when none, right-padded
    with 0 or cut to two digits. A value that does not fit decimal(18,2) gives null.
    """
    digits = F.regexp_replace(_c(fraction), "[^0-9]", "")
    cents_digits = F.regexp_replace(F.coalesce(_c(cents), F.lit("")), "[^0-9]", "")
    cents2 = F.rpad(
        F.when(cents_digits == "", F.lit("00")).otherwise(cents_digits), 2, "0"
    )
    text = F.concat(digits, F.lit("."), cents2)
    return F.when(digits != "", text.try_cast(MONEY))


def item_id(url: str | Column) -> Column:
    """Catalogue id (`/p/MLB<digits>`) wherever it appears, else the listing id (`MLB-` and 6+ digits)."""
    u = _c(url)
    catalogue = F.nullif(F.regexp_extract(u, site.CATALOGUE_ID_PATTERN, 1), F.lit(""))
    listing = F.nullif(F.regexp_extract(u, site.LISTING_ID_PATTERN, 1), F.lit(""))
    return F.coalesce(catalogue, listing)


def seller(seller_text: str | Column) -> Column:
    """Drop a leading `por ` (any case) and strip; an empty rest gives null."""
    s = _c(seller_text)
    rest = F.nullif(strip_unicode(F.substring(s, 5, 1 << 30)), F.lit(""))
    return F.when(F.lower(s).startswith("por "), rest).otherwise(s)


def image_url(data_src: str | Column, src: str | Column) -> Column:
    """Non-empty `data-src`, else `src`; an empty value or a `data:` URI gives null with no second try."""
    ds, sr = _c(data_src), _c(src)
    chosen = F.when(ds.isNotNull() & (ds != ""), ds).otherwise(sr)
    return F.when((chosen != "") & ~chosen.startswith("data:"), chosen)


def _badge(text: Column) -> Column:
    return F.when(F.upper(text).contains(site.OFFER_BADGE_WORD), text)


def promotion_type(highlight: str | Column, countdown: str | Column) -> Column:
    """The first badge (highlight, then countdown) naming an offer, upper-cased, spaces collapsed."""
    chosen = F.coalesce(_badge(_c(highlight)), _badge(_c(countdown)))
    return F.regexp_replace(strip_unicode(F.upper(chosen)), r"(?U)\s+", " ")


def money_cents(col: str | Column) -> Column:
    """Exact integer cents of a decimal(18,2) value."""
    return (_c(col) * F.lit(100)).cast("bigint")


def discount_percent(original: str | Column, price: str | Column) -> Column:
    """Real discount in percent, rounded to two decimals by the value's exact binary form.

    Null unless original > price. The quotient is computed in wide decimals, which
    hold every price, and taken as the nearest double, rounded half-to-even on exact
    ties only.
    """
    o, p = _c(original), _c(price)
    gap = ((o - p) * F.lit(10_000)).cast("decimal(21,0)")
    exact_double = (gap / F.nullif((o * F.lit(100)).cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))).cast("double")
    rounded = F.regexp_replace(F.format_number(exact_double, 2), ",", "").cast("double")
    return F.when(o.isNotNull() & (o > p), rounded)


def dedupe_key(marketplace: str | Column, item: str | Column, price: str | Column) -> Column:
    """`<marketplace>_<item id>_<price with two decimals>`."""
    return F.concat_ws("_", _c(marketplace), _c(item), _c(price).cast(MONEY).cast("string"))


def category_id(source: str | Column) -> Column:
    """Category id from a feed URL's `category=` parameter, or the general category."""
    found = F.nullif(F.regexp_extract(_c(source), site.CATEGORY_PARAM_PATTERN, 1), F.lit(""))
    return F.coalesce(found, F.lit(site.GENERAL_CATEGORY))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def local_time(ts: str | Column, zone: str = site.DISPLAY_TIME_ZONE) -> Column:
    """Wall-clock time of an instant in `zone`, as timestamp_ntz (session zone must be UTC)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz"))


def discount_hundredths(col: str | Column) -> Column:
    """A stored discount taken as its exact two-decimal value, in integer hundredths."""
    return (_c(col).cast("decimal(20,2)") * F.lit(100)).cast("bigint")


def round_tenths_half_up(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to one decimal, from integers.

    Both arguments are integer counts of tenths' denominators; the result is
    sign(n) * floor((2|n| + d) / (2d)) / 10 for the ratio n / d expressed in tenths.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(n) * 2 + d, F.nullif(d * 2, F.lit(0)))
    return F.when(d != 0, F.signum(n) * mag / F.lit(10.0))


def avg_discount_expr(col: str | Column) -> Column:
    """Mean of non-null two-decimal discounts, rounded half away from zero to one decimal."""
    h = discount_hundredths(col)
    total = F.sum(h)
    n = F.count(h)
    # mean in hundredths = total / n; in tenths of a percent = total / (10 n)
    return round_tenths_half_up(total, n * F.lit(10))


def max_discount_expr(col: str | Column) -> Column:
    """Largest two-decimal discount, rounded half away from zero to one decimal."""
    return round_tenths_half_up(F.max(discount_hundredths(col)), F.lit(10))
