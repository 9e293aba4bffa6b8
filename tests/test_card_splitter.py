"""The card splitter agrees with a reference built on the standard library HTML parser."""

import gc

import duckdb
import pyarrow as pa
import pytest

import reference_tree
from conftest import tables_dir
from pricetrail.functions import html_cards
from pricetrail.functions.html_cards import page_cards
from pricetrail.operators import cards as card_steps
from pricetrail.schemas import CARD_FIELDS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_cards_as_stdlib_reference_on_every_page(scale):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT capture_id, html FROM '{tables_dir(scale)}/captures.parquet' WHERE html IS NOT NULL"
    ).fetchall()
    assert rows
    for cid, html in rows:
        assert page_cards(html) == reference_tree.page_cards(html), cid


# Made-up markup fragments with the fields that each card must give.
FRAGMENTS = [
    (
        '<div class="poly-card"><A CLASS="poly-component__title" HREF="/p/MLB1?a=1&amp;b=2">Título &lt;ok&gt;</A></div>',
        [{"title": "Título <ok>", "url": "/p/MLB1?a=1&b=2"}],
    ),
    (
        "<div class='poly-card'><a class=poly-component__title href=/p/MLB2>Sem aspas</a></div>",
        [{"title": "Sem aspas", "url": "/p/MLB2"}],
    ),
    (
        '<div class="poly-card"><img class="poly-component__picture" data-src="" src="x.webp"><img src="y"></div>',
        [{"image_data_src": "", "image_src": "x.webp"}],
    ),
    (
        '<div class="poly-card"><span class="poly-component__seller">Por <b>Loja</b><!-- c --> Boa</span></div>',
        [{"seller_text": "Por Loja Boa"}],
    ),
    (
        '<div class="x poly-card y"><p>um<p>dois<a class="poly-component__title" href="/p/MLB3">t</a></div>',
        [{"title": "t", "url": "/p/MLB3"}],
    ),
    ('<div class="poly-card"><script>document.write("<div class=poly-card>")</script><style>.a{}</style></div>', [{}]),
    (
        '<ul><li><div class="poly-card">a<li><div class="poly-card"><i class="poly-component__seller">b</i></ul>',
        [{}, {"seller_text": "b"}],
    ),
    (
        '<div class="poly-card" class="other"><a class="poly-component__title" href="/p/MLB4" href="/p/MLB5">t</a></div>',
        [{"title": "t", "url": "/p/MLB4"}],
    ),
    # Text-only elements and templates hold no cards, though a title's text counts where it stands.
    *((f'<{tag}><div class="poly-card">x</div></{tag}>', []) for tag in ("textarea", "title", "iframe", "template", "noframes")),
    (
        '<div class="poly-card"><template><i class="poly-component__seller">no</i></template><i class="poly-component__seller">b</i></div>',
        [{"seller_text": "b"}],
    ),
    # Short and odd comments end where HTML5 ends them.
    ('<!--><div class="poly-card"></div><!-- a --!><div class="poly-card"></div><!---><div class="poly-card"></div>', [{}, {}, {}]),
    # Only ASCII white space parts class names and ends unquoted values.
    ('<div class="x\u00a0poly-card"></div><div class="x\fpoly-card"><a class=poly-component__title href=/p\u00a0q>t</a></div>', [{"title": "t", "url": "/p\u00a0q"}]),
    # A stray quote after a value belongs to the next attribute's name.
    (
        '<div class="poly-card""><a class="poly-component__title" href="/p/MLB6">t</a></div><div class="poly-card"></div>',
        [{"title": "t", "url": "/p/MLB6"}, {}],
    ),
    ("""<div class="poly-card"><img class="poly-component__picture" alt=L'Oreal src="z.webp"></div>""", [{"image_src": "z.webp"}]),
    ('<div class="poly-card"><img alt="a class=poly-component__picture" src="no.webp"></div>', [{}]),
    # An end tag inside a card does not close an element around the card.
    (
        '<span><div class="poly-card"></span><i class="poly-component__seller">Por Sul</i></div></span>',
        [{"seller_text": "Por Sul"}],
    ),
    (
        '<div class="poly-card"><a class="poly-component__title" href="/p/MLB7?x=1&currency=BRL&region=sul">t</a></div>',
        [{"title": "t", "url": "/p/MLB7?x=1&currency=BRL&region=sul"}],
    ),
]


@pytest.mark.parametrize("html,expected", FRAGMENTS)
def test_cards_of_fragments(html, expected):
    cards = [dict(zip(CARD_FIELDS, fields)) for _, fields in page_cards(html)]
    assert [{k: v for k, v in card.items() if v is not None} for card in cards] == expected


def test_a_card_that_fails_leaves_the_others(monkeypatch):
    def fail_on_second(card, selectors, read=html_cards.card_fields):
        if card.text() == "dois":
            raise ValueError("unreadable card")
        return read(card, selectors)

    monkeypatch.setattr(html_cards, "card_fields", fail_on_second)
    cards = page_cards("".join(f'<div class="poly-card">{word}</div>' for word in ("um", "dois", "tres")))
    assert [position for position, _ in cards] == [0, 2]


def test_a_parsed_page_leaves_nothing_to_the_cycle_collector():
    page = '<ul><li><div class="poly-card"><a class="poly-component__title" href="/p/MLB8">t</a></div></ul>' * 50
    gc.collect()
    gc.disable()
    try:
        assert len(page_cards(page)) == 50
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_memory_for_parsing_does_not_grow_with_the_batch(monkeypatch):
    monkeypatch.setattr(html_cards, "PARSED_AT_ONCE", 200)
    page = '<div class="poly-card">um</div>'
    html = [page, None, page * 20, *[page] * 30, ""]
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(len(html))), "html": pa.array(html, pa.string())})
    parts = list(html_cards.split_pages(iter([batch])))
    rows = [r for part in parts for r in part.to_pylist()]
    assert max(len({r["capture_id"] for r in part.to_pylist()}) for part in parts) <= 7
    assert [r["capture_id"] for r in rows if r["card_pos"] is None] == list(range(len(html)))
    assert sum(r["card_pos"] is not None for r in rows) == 51


def test_many_pages_in_one_split_are_spread(spark, monkeypatch):
    monkeypatch.setattr(card_steps, "PAGES_PER_TASK", 10)
    pages = spark.range(5000).withColumnRenamed("id", "capture_id")
    cores = spark.sparkContext.defaultParallelism
    assert card_steps.spread_for_parsing(pages, cores).rdd.getNumPartitions() == max(501, 4 * cores)
    assert card_steps.spread_for_parsing(pages, 501) is pages
