"""Value tables for the per-card rules, evaluated as Spark column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import columns as C
from pricetrail.operators import landing as L


def one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "fraction,cents,expected",
    [
        ("12.345.678", "05", "12345678.05"),
        ("10", "5", "10.50"),
        ("10", "999", "10.99"),
        ("R$ 1.299", "90", "1299.90"),
        ("—", None, None),
        ("R$ 48", "sem centavos", "48.00"),
        ("grátis", "15", None),
        (None, "15", None),
        ("007", "1 2", "7.12"),
        ("9.876.543.210.123.456", "78", "9876543210123456.78"),
        ("98.765.432.101.234.567", "89", None),
    ],
)
def test_parse_money(spark, fraction, cents, expected):
    got = one(spark, C.parse_money("f", "c"), [(fraction, cents)], "f string, c string")[0]
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize(
    "url,expected",
    [
        ("https://x.example/p/MLB123456", "MLB123456"),
        ("https://x.example/MLB-123456-x", "MLB-123456"),
        ("https://x.example/MLB-12345-x", None),
        ("https://x.example/MLB-1234567?next=/p/MLB9", "MLB9"),
        ("https://x.example/p/MLB111?ref=MLB-2222222&id=/p/MLB333", "MLB111"),
        ("https://x.example/nothing", None),
        (None, None),
        ("https://x.example/p/mlb123", None),
    ],
)
def test_item_id(spark, url, expected):
    assert one(spark, C.item_id("u"), [(url,)], "u string")[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Por Loja X", "Loja X"), ("POR Loja", "Loja"), ("Porto Sul", "Porto Sul"), ("por", "por"),
     ("por ", None), ("por   Loja ", "Loja"), (None, None), ("Loja", "Loja")],
)
def test_seller(spark, text, expected):
    assert one(spark, C.seller("s"), [(text,)], "s string")[0] == expected


@pytest.mark.parametrize(
    "data_src,src,expected",
    [
        ("https://i/1.webp", "https://i/2.webp", "https://i/1.webp"),
        ("", "https://i/2.webp", "https://i/2.webp"),
        (None, "https://i/2.webp", "https://i/2.webp"),
        ("data:image/gif;base64,AAA", "https://i/2.webp", None),
        (None, "data:image/gif;base64,AAA", None),
        (None, None, None),
        ("", "", None),
        (None, "", None),
    ],
)
def test_image_url(spark, data_src, src, expected):
    assert one(spark, C.image_url("d", "s"), [(data_src, src)], "d string, s string")[0] == expected


@pytest.mark.parametrize(
    "highlight,countdown,expected",
    [
        ("OFERTA DO DIA", None, "OFERTA DO DIA"),
        (None, "Oferta relâmpago", "OFERTA RELÂMPAGO"),
        ("MAIS VENDIDO", "Super  oferta", "SUPER OFERTA"),
        ("MAIS VENDIDO", None, None),
        (None, "Termina em 02:13:55", None),
        ("Oferta  imperdível", "Oferta relâmpago", "OFERTA IMPERDÍVEL"),
        (None, None, None),
    ],
)
def test_promotion_type(spark, highlight, countdown, expected):
    got = one(spark, C.promotion_type("h", "c"), [(highlight, countdown)], "h string, c string")[0]
    assert got == expected


@pytest.mark.parametrize(
    "price,original,expected",
    [
        ("79.90", "80.00", 0.12),
        ("389.30", "400.00", 2.67),
        ("199.99", "200.00", 0.01),
        ("999.99", "1000.00", 0.0),
        ("0.00", "10.00", 100.0),
        ("999.90", "1299.90", 23.08),
        ("150.00", "300.00", 50.0),
        ("100.00", "100.00", None),
        ("100.00", None, None),
        ("120.00", "100.00", None),
    ],
)
def test_discount_percent(spark, price, original, expected):
    rows = [(Decimal(price), None if original is None else Decimal(original))]
    got = one(spark, C.discount_percent("o", "p"), rows, "p decimal(18,2), o decimal(18,2)")[0]
    assert got == expected


def test_discount_matches_exact_rounding_on_many_pairs(spark):
    """Against Python's correctly rounded arithmetic on pairs chosen to hit many ties."""
    from fractions import Fraction

    pairs = [(p, o) for o in range(1, 4001, 7) for p in range(0, o, max(1, o // 37))]
    df = spark.createDataFrame(pairs, "p long, o long").select(
        (F.col("p") / 100).cast("decimal(18,2)").alias("p"), (F.col("o") / 100).cast("decimal(18,2)").alias("o")
    )
    got = df.select("p", "o", C.discount_percent("o", "p").alias("d")).collect()
    for r in got:
        exact = Fraction(int(r["o"] * 100) - int(r["p"] * 100), int(r["o"] * 100)) * 100
        assert r["d"] == round(float(exact), 2), (r["p"], r["o"])


def test_dedupe_key(spark):
    rows = [("mercado_livre", "MLB1", Decimal("755.65")), ("mercado_livre", "MLB-2222222", Decimal("150"))]
    got = one(spark, C.dedupe_key("m", "i", "p"), rows, "m string, i string, p decimal(18,2)")
    assert got == ["mercado_livre_MLB1_755.65", "mercado_livre_MLB-2222222_150.00"]


@pytest.mark.parametrize(
    "source,expected",
    [
        ("https://x.example/ofertas?category=MLB3340", "MLB3340"),
        ("https://x.example/ofertas?Category=MLB3340", "GERAL"),
        ("https://x.example/ofertas?sort=relevance&category=MLB5120", "MLB5120"),
        ("https://x.example/ofertas", "GERAL"),
        ("https://x.example/ofertas?category=MLB9999", "MLB9999"),
    ],
)
def test_category_id(spark, source, expected):
    assert one(spark, C.category_id("s"), [(source,)], "s string")[0] == expected


def test_resolve_categories_names(spark):
    from pricetrail.operators.cards import resolve_categories

    cats = spark.createDataFrame([("MLB3340", "Computação", "u")], "category string, category_name string, feed_url string")
    srcs = spark.createDataFrame(
        [("https://x/o?category=MLB3340",), ("https://x/o?category=MLB9999",), ("https://x/o",), ("https://x/o",)],
        "source string",
    )
    got = {r["source"]: (r["category"], r["category_name"]) for r in resolve_categories(srcs, cats).collect()}
    assert got == {
        "https://x/o?category=MLB3340": ("MLB3340", "Computação"),
        "https://x/o?category=MLB9999": ("MLB9999", "MLB9999"),
        "https://x/o": ("GERAL", "Ofertas (geral)"),
    }


STAGED_COLUMNS = (
    "marketplace string, item_id string, url string, title string, price string, original_price string, "
    "discount_percent double, seller string, image_url string, source string, currency string, category string, "
    "category_name string, promotion_type string, dedupe_key string, execution_id string, collected_at string"
)


def staged_row(**over):
    base = dict(
        marketplace="mercado_livre", item_id="MLB1", url="https://x/p/MLB1", title="T", price="10.00",
        original_price="20.00", discount_percent=50.0, seller=None, image_url=None, source="https://x/o",
        currency="BRL", category="GERAL", category_name="Ofertas (geral)", promotion_type=None,
        dedupe_key="mercado_livre_MLB1_10.00", execution_id="r1", collected_at="2026-01-05T04:06:24.496346+00:00",
    )
    base.update(over)
    return tuple(base.values())


@pytest.mark.parametrize(
    "over,problem",
    [
        ({}, None),
        ({"collected_at": "2026-01-05T04:06:24Z"}, None),
        ({"collected_at": "2026-01-05T00:02:00-03:00"}, None),
        ({"collected_at": "2026-01-05T04:06:24.496346"}, "no_zone"),
        ({"collected_at": "yesterday"}, "bad_value:collected_at"),
        ({"title": None}, "missing:title"),
        ({"title": None, "url": None}, "missing:url"),
        ({"category_name": None}, "missing:category_name"),
        ({"price": "1.299,00"}, "bad_value:price"),
        ({"original_price": "abc"}, "bad_value:original_price"),
        ({"original_price": None}, None),
        ({"seller": None, "promotion_type": None}, None),
    ],
)
def test_offer_contract(spark, over, problem):
    df = spark.createDataFrame([staged_row(**over)], STAGED_COLUMNS)
    r = L.check_offer_contract(df).collect()[0]
    assert r["problem"] == problem
    assert r["ok"] == (problem is None)


def test_typed_offers_apply_offsets(spark):
    import datetime as dt

    df = spark.createDataFrame([staged_row(collected_at="2026-01-05T00:02:00-03:00")], STAGED_COLUMNS)
    r = L.typed_offers(df).collect()[0]
    assert r["collected_at"] == dt.datetime(2026, 1, 5, 3, 2)
    assert r["price"] == Decimal("10.00")


def test_discounts_and_rounding_are_exact_at_any_size(spark):
    prices = [("1234567890123456.00", "1234567890123400.00"), ("9999999999999999.99", "0.01"), ("200.00", "199.99")]
    rows = spark.createDataFrame([tuple(map(Decimal, p)) for p in prices], "o decimal(18,2), p decimal(18,2)")
    assert [r[0] for r in rows.select(C.discount_percent("o", "p")).collect()] == [0.0, 100.0, 0.01]
    spread = C.round_tenths_half_up(F.lit((1000003 - 666502) * 1000), F.lit(1000003))
    mean = C.round_tenths_half_up(F.lit(3004999999), F.lit(10_000_000))
    assert tuple(spark.range(1).select(spread, mean).first()) == (33.3, 30.0)


def test_link_parameters_that_look_like_entities_stay():
    from pricetrail.functions.html_cards import _attribute_text

    assert _attribute_text("/p?a=1&currency=BRL&section=2&copy=3&amp;b=4") == "/p?a=1&currency=BRL&section=2&copy=3&b=4"
