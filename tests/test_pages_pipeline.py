"""Small made-up feed pages run through the whole collection job.

All pages, items, sellers and URLs below are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from pricetrail import schemas
from pricetrail.functions.html_cards import page_cards
from pricetrail.operators import reports as P
from pricetrail.plans.collect import Collection
from pricetrail.sources.history_store import empty_history

FEED = "https://shop.example/ofertas?category=MLB3340"
FEED2 = "https://shop.example/ofertas?category=MLB5120"


def card(item, price, original=None, badge=None, seller="Por Loja Teste", title=None):
    """One product card in the feed's markup; `price` and `original` are like '1.299,90'."""

    def money(v):
        frac, _, cents = v.partition(",")
        c = f'<span class="andes-money-amount__cents">{cents}</span>' if cents else ""
        return f'<span class="andes-money-amount__fraction">{frac}</span>{c}'

    href = f"https://shop.example/produto/p/{item}" if not item.startswith("MLB-") else f"https://shop.example/{item}-x"
    prev = f'<s class="andes-money-amount andes-money-amount--previous">{money(original)}</s>' if original else ""
    hl = f'<span class="poly-component__highlight">{badge}</span>' if badge else ""
    return (
        f'<li><div class="poly-card poly-card--grid-card">{hl}'
        f'<img class="poly-component__picture" src="https://img.example/{item}.webp">'
        f'<a class="poly-component__title" href="{href}">{title or "Produto " + item}</a>'
        f'<span class="poly-component__seller">{seller}</span>'
        f'<div class="poly-component__price">{prev}<div class="poly-price__current">{money(price)}</div></div>'
        f"</div></li>"
    )


def page(*cards):
    return (
        '<!DOCTYPE html><html><head><style>.poly-card{}</style></head><body>'
        '<!-- <div class="poly-card"><a class="poly-component__title" href="/p/MLB1">x</a></div> -->'
        '<script>var t = "<div class=\\"poly-card\\"><a class=\\"poly-component__title\\" href=\\"/p/MLB2\\">y</a>";</script>'
        f'<ol>{"".join(cards)}</ol></body></html>'
    )


def test_page_cards_edge_cases():
    html = page(
        card("MLB710345", "74,50", "1.120,05", seller="Por Casa Azul"),
        card("MLB-8812345", "63", "91"),
        '<li><div class="poly-card"><img class="poly-component__picture" src="/i/9.webp"></div></li>',
        '<li><div class="poly-card--grid-card"><a class="poly-component__title" href="/p/MLB3">z</a></div></li>',
        '<li><div class="poly-card"><a class="poly-component__title" href="/p/MLB444444">'
        "\n  Fone <b>Bluetooth</b>&nbsp;&amp; Cabo \u00a0 </a>"
        '<span class="poly-component__seller">POR  Loja Dois<div class="poly-price__current">'
        '<span class="andes-money-amount__fraction">R$ 1.000</span></div></div></li>',
    )
    cards = page_cards(html)
    assert [pos for pos, _ in cards] == [0, 1, 2, 3]
    fields = [dict(zip(schemas.CARD_FIELDS, f)) for _, f in cards]
    assert fields[0]["title"] == "Produto MLB710345"
    assert fields[0]["price_fraction"] == "74" and fields[0]["price_cents"] == "50"
    assert fields[0]["previous_fraction"] == "1.120" and fields[0]["previous_cents"] == "05"
    assert fields[0]["seller_text"] == "Por Casa Azul"
    assert fields[1]["url"] == "https://shop.example/MLB-8812345-x" and fields[1]["price_cents"] is None
    assert fields[2]["title"] is None and fields[2]["image_src"] == "/i/9.webp"
    assert fields[3]["title"] == "Fone Bluetooth & Cabo"
    assert fields[3]["seller_text"] == "POR  Loja Dois R$ 1.000"
    assert fields[3]["price_fraction"] == "R$ 1.000"


def _captures(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURES)


def _requests(spark, rows):
    return spark.createDataFrame(rows, schemas.COLLECT_REQUESTS)


def _categories(spark):
    return spark.createDataFrame(
        [("MLB3340", "Computação", FEED), ("MLB5120", "Games e Consoles", FEED2)], schemas.CATEGORIES
    )


T0 = dt.datetime(2026, 6, 20, 12, 0)


def test_pagination_shares_seen_keys_across_sources(spark):
    """Source 0 shows {a}, {a}, {b}; source 1 shows {b}, {c}: source 0 stops on page 2."""
    a, b, c = card("MLB100001", "10", "20"), card("MLB100002", "10", "20"), card("MLB100003", "10", "20")
    rows = [
        (1, "run1", FEED, 0, 1, 200, FEED, page(a), T0),
        (2, "run1", FEED, 0, 2, 200, FEED + "&page=2", page(a), T0),
        (3, "run1", FEED, 0, 3, 200, FEED + "&page=3", page(b), T0),
        (4, "run1", FEED2, 1, 1, 200, FEED2, page(b), T0),
        (5, "run1", FEED2, 1, 2, 200, FEED2 + "&page=2", page(c), T0),
        (5, "run1", FEED2, 1, 2, 200, FEED2 + "&page=2", page(c), T0),
    ]
    req = [("run1", T0, "api", [FEED, FEED2], 5, False, None)]
    col = Collection(_captures(spark, rows), _requests(spark, req), _categories(spark), materialize=False)
    visited = sorted((r["source_idx"], r["page"], r["stops"]) for r in col.visited.collect())
    assert visited == [(0, 1, False), (0, 2, True), (1, 1, False), (1, 2, False)]
    kept = sorted((r["item_id"], r["source_idx"], r["page"]) for r in col.kept.collect())
    assert kept == [("MLB100001", 0, 1), ("MLB100002", 1, 1), ("MLB100003", 1, 2)]


def test_dedupe_happens_before_promotion_filter(spark):
    """A key first seen without a discount hides a later discounted copy; a gap ends a source."""
    plain = card("MLB200001", "50")
    disc = card("MLB200001", "50", "80")
    rows = [
        (1, "run1", FEED, 0, 1, 200, FEED, page(plain, card("MLB200002", "5", "9")), T0),
        (2, "run1", FEED, 0, 2, 200, FEED, page(disc, card("MLB200003", "5", "9")), T0),
        (3, "run1", FEED, 0, 4, 200, FEED, page(card("MLB200004", "5", "9")), T0),
    ]
    req = [("run1", T0, "api", [FEED], 10, False, None)]
    col = Collection(_captures(spark, rows), _requests(spark, req), _categories(spark), materialize=False)
    promos = sorted(r["item_id"] for r in col.promotions.collect())
    assert promos == ["MLB200002", "MLB200003"]
    assert sorted(r["page"] for r in col.visited.collect()) == [1, 2]


def test_walls_need_a_200_without_offers(spark):
    wall = "<html><body><p>Para continuar, acesse sua conta</p></body></html>"
    rows = [
        (1, "run1", FEED, 0, 1, 200, FEED + "/account-verification", "<html></html>", T0),
        (2, "run2", FEED, 0, 1, 403, FEED, wall, T0),
        (3, "run3", FEED, 0, 1, 200, FEED, page(card("MLB300001", "5", "9")) + "account-verification", T0),
        (4, "run4", FEED, 0, 1, 200, FEED, wall, T0),
    ]
    req = [(f"run{i}", T0, "api", [FEED], 5, False, None) for i in range(1, 5)]
    col = Collection(_captures(spark, rows), _requests(spark, req), _categories(spark), materialize=False)
    got = {r["execution_id"]: r["walled"] for r in col.walls.collect()}
    assert got == {"run1": True, "run3": False, "run4": True}
    summary = {r["execution_id"]: r["walled"] for r in col.summaries(empty_history(spark)).collect()}
    assert summary == {"run1": True, "run2": False, "run3": False, "run4": True}


def test_three_run_merge_scenario(spark):
    """A at 100 then 90 then 100 again; B twice on one page in run 1."""
    A, B = "MLB400001", "MLB400002"
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [
        (1, "r1", FEED, 0, 1, 200, FEED,
         page(card(A, "100", "200", badge="OFERTA DO DIA"), card(B, "50", "100"), card(B, "50", "100")), t1),
        (2, "r2", FEED, 0, 1, 200, FEED, page(card(A, "90", "200")), t2),
        (3, "r3", FEED, 0, 1, 200, FEED, page(card(A, "100", "250")), t3),
    ]
    m = [t + dt.timedelta(minutes=30) for t in (t1, t2, t3)]
    req = [(f"r{i + 1}", T0, "scheduler", [FEED], 5, True, m[i]) for i in range(3)]
    col = Collection(_captures(spark, rows), _requests(spark, req), _categories(spark), materialize=False)
    summary = {r["execution_id"]: (r["inserted"], r["duplicates"], r["rows_written"])
               for r in col.summaries(empty_history(spark)).collect()}
    assert summary == {"r1": (3, 0, 2), "r2": (1, 0, 1), "r3": (0, 1, 0)}
    history = col.merged_history(empty_history(spark))
    rows = {r["dedupe_key"]: r for r in history.collect()}
    assert len(rows) == 3
    a100 = rows[f"mercado_livre_{A}_100.00"]
    assert a100["original_price"] == Decimal("200.00") and a100["discount_percent"] == 50.0
    assert a100["execution_id"] == "r1" and a100["promotion_type"] is None
    assert a100["last_seen_at"] == m[2] and a100["inserted_at"] == m[0]
    current = P.current_promotions(history)
    assert {r["item_id"]: r["price"] for r in current.collect()}[A] == Decimal("100.00")
    changes = P.top_price_changes(history, current).collect()
    assert [(r["item_id"], r["spread_pct"]) for r in changes] == [(A, 10.0)]


def test_dry_run_samples_first_five_in_collection_order(spark):
    cards = [card(f"MLB5000{i:02d}", "10", "20") for i in range(7)]
    rows = [
        (1, "dry", FEED, 0, 1, 200, FEED, page(*cards[:3]), T0),
        (2, "dry", FEED, 0, 2, 200, FEED, page(*cards[3:]), T0),
    ]
    req = [("dry", T0, "cli", [FEED], 5, False, None)]
    col = Collection(_captures(spark, rows), _requests(spark, req), _categories(spark), materialize=False)
    got = col.dry_run_samples(5).orderBy("sample_pos").collect()
    assert [r["item_id"] for r in got] == [f"MLB5000{i:02d}" for i in range(5)]
    assert {(r["collected"], r["promotions"], r["filtered_out"]) for r in got} == {(7, 7, 0)}


@pytest.mark.parametrize("broadcast_max_rows", [0, 1_000_000])
def test_replay_equals_merging_one_batch_at_a_time(spark, broadcast_max_rows):
    """Both merge strategies (broadcast keys, full outer join) equal a batch-by-batch loop."""
    from pricetrail.operators import merge as M

    def batch(eid, merge_at, rows):
        out = []
        for item, price, badge, ca in rows:
            key = f"mercado_livre_{item}_{price}"
            out.append(("mercado_livre", item, "u", "t", Decimal(price), Decimal("999.00"), 1.0, None, None,
                        FEED, "BRL", "MLB3340", "Computação", badge, key, eid, ca, merge_at))
        return out

    from pyspark.sql import types as T

    schema = T.StructType(list(schemas.OFFERS.fields) + [T.StructField("merge_at", T.TimestampType())])
    b1 = batch("e1", t(1), [("MLB1", "10.00", "X", t(0)), ("MLB2", "20.00", None, t(0))])
    b2 = batch("e2", t(3), [("MLB1", "10.00", None, t(2)), ("MLB3", "30.00", "Y", t(2))])
    b3 = batch("e0", t(3), [("MLB3", "30.00", "Z", t(2)), ("MLB4", "40.00", "W", t(2))])
    b4 = batch("e4", t(5), [("MLB2", "20.00", "V", t(4)), ("MLB9", "90.00", None, t(4))])
    base = spark.createDataFrame(
        [r[:17] + (t(-5), t(-5), dt.date(2026, 6, 20)) for r in batch("old", t(-5), [("MLB9", "90.00", "OLD", t(-6))])],
        schemas.HISTORY,
    )
    batches = [b1, b2, b3, b4]
    all_rows = spark.createDataFrame([r for b in batches for r in b], schema)
    once = M.replay(base, all_rows, broadcast_max_rows=broadcast_max_rows)
    step = base
    for b in sorted(batches, key=lambda b: (b[0][-1], b[0][15])):
        step = M.replay(step, spark.createDataFrame(b, schema), broadcast_max_rows=broadcast_max_rows)
        step = spark.createDataFrame(step.collect(), schemas.HISTORY)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, step.collect()))
    again = M.replay(once, spark.createDataFrame(b4, schema))
    assert again.count() == once.count()


def t(h):
    return T0 + dt.timedelta(hours=h)


def test_run_pipeline_dry_and_persisted(spark, tmp_path):
    from pricetrail.plans.collect import run_pipeline

    rows = [
        (1, "r1", FEED, 0, 1, 200, FEED, page(card("MLB600001", "10", "20"), card("MLB600002", "10")), T0),
    ]
    req = [("r1", T0, "api", [FEED], 5, True, T0 + dt.timedelta(minutes=30))]
    args = (_captures(spark, rows), _requests(spark, req), _categories(spark), empty_history(spark))
    dry = run_pipeline(*args, persist=False)
    assert dry.history is None
    assert [r["item_id"] for r in dry.sample.collect()] == ["MLB600001"]
    done = run_pipeline(*args, history_path=str(tmp_path / "history"), persist=True)
    assert [r["dedupe_key"] for r in done.history.collect()] == ["mercado_livre_MLB600001_10.00"]
    assert {r["execution_id"]: r["inserted"] for r in done.summaries.collect()} == {"r1": 1}
