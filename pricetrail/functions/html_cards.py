"""Split a feed page into product cards and read each card's raw text fields.

Pages are not well-formed XML, so Spark's xpath functions cannot read them. This
module follows the open elements of a page by the HTML5 rules that matter for
feed pages: tag and attribute names are case-insensitive, entities are decoded,
void elements never hold children, a self-closing slash on other elements is
ignored, an unclosed element ends with its parent, some start tags close an
open sibling (`p`, `li`, `a`, ...), comments, scripts, titles and other text-only
elements hold no elements, and what lies in a `template` is not part of the page.
Tokens are found with one compiled regular expression and no tree is built, which keeps
the per-page cost low. It is a small per-page helper called from
`mapInArrow`; it selects by tag and whole class token only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.schemas import CARD_FIELDS
from pricetrail.site import DEFAULT_SELECTORS, CardSelectors

PARSED_AT_ONCE = 4 << 20
# Tags of so many characters are read anew each time; shorter ones are remembered.
LONG_TAG = 500
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is text, never markup. Character references count in the first kind only.
PLAIN_TEXT_TAGS = frozenset(["textarea", "title"])
RAW_TEXT_TAGS = frozenset("iframe noembed noframes script style xmp".split())
# Elements whose content is no text of the page.
HIDDEN_TAGS = frozenset(["script", "style", "template"])
# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    (
        "address article aside blockquote details dialog div dl fieldset figcaption figure "
        "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
        "table ul li dd dt"
    ).split()
)
# Start tags that close an open element of the same kind (or of a sibling kind).
CLOSES_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}
CLOSING_TAGS = CLOSES_P | CLOSES_SIBLING.keys()
# Elements that bound the search for an open sibling to close. List entries look past a <div>.
SCOPE_TAGS = frozenset("ul ol table html body td th div".split())
LIST_SCOPE_TAGS = SCOPE_TAGS - {"div"}
LIST_ENTRY_TAGS = frozenset(["li", "dt", "dd"])
# Block elements: an end tag of any other element never reaches past an open one of these.
BLOCK_TAGS = CLOSES_P | frozenset(
    (
        "article body button caption center colgroup head html iframe noscript object search select "
        "summary tbody td template textarea tfoot th thead title tr"
    ).split()
)
# An end tag of a block element reaches as far as the innermost open one of these.
BLOCK_SCOPE_TAGS = frozenset("caption html object table td template th".split())
TABLE_PART_TAGS = frozenset("caption colgroup table tbody td tfoot th thead tr".split())
TABLE_SCOPE_TAGS = frozenset(["table", "template"])


class Element:
    """An element whose attributes or text a card's fields may need. It knows its ancestors' classes, not the ancestors."""

    __slots__ = ("tag", "_raw", "_attrs", "classes", "around", "texts", "parts")

    def __init__(self, tag: str, raw: str, classes: frozenset[str], around: frozenset[str]):
        self.tag = tag
        self._raw = raw
        self._attrs: dict[str, str] | None = None
        self.classes = classes
        self.around = around  # class tokens of its ancestors, as far as selectors name them
        self.texts: list[str] = []  # text nodes inside, in document order
        self.parts: list[Element] = []  # of a card: the elements inside that fields may read, in document order

    @property
    def attrs(self) -> dict[str, str]:
        """Attributes, parsed on first use (most elements are only tested for their class)."""
        if self._attrs is None:
            self._attrs = _attributes(self._raw) if self._raw else {}
        return self._attrs

    def text(self) -> str | None:
        """Text nodes stripped of Unicode white space, empty ones dropped, joined by one space."""
        parts = [t.strip() for t in self.texts]
        joined = " ".join(p for p in parts if p)
        return joined or None


class Place(NamedTuple):
    """What text and elements right inside an open element belong to."""

    cards: tuple[Element, ...]  # open cards around
    readers: tuple[Element, ...]  # elements whose text this is
    around: frozenset[str]
    in_template: bool


# HTML's white space: the page may use others, such as the no-break space, within names and values.
_W = r" \t\n\f\r"
# A quote right after `=` opens a quoted value; anywhere else it is an ordinary character.
_VALUE = rf"""[{_W}]*+=[{_W}]*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^{_W}>"'][^{_W}>]*+)?+)"""
_ATTR = re.compile(rf"([^{_W}/>][^{_W}/>=]*+)(?:{_VALUE})?+")
_ANY_ATTR = re.sub(r"\((?=\[)", "(?:", _ATTR.pattern)
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|</([A-Za-z][^{_W}/>]*)[^>]*(?:>|\Z)"
    rf"|<([A-Za-z][^{_W}/>]*+)((?:[{_W}/]++|{_ANY_ATTR})*+)(>?)",
    re.S,
)
_CLASS = re.compile(rf"[^{_W}]+")
_BARE_REFERENCE = re.compile(r"&([A-Za-z][A-Za-z0-9]*+)(?!;)(=?)")
_TEXT_END = {tag: re.compile(rf"</{tag}[{_W}/>]", re.I) for tag in PLAIN_TEXT_TAGS | RAW_TEXT_TAGS}


def _find_open(open_tags: list[str], tags: tuple[str, ...], scope: frozenset[str]) -> int:
    """The innermost open element of `tags`, unless an element of `scope` lies inside it."""
    for i in range(len(open_tags) - 1, 0, -1):
        tag = open_tags[i]
        if tag in tags:
            return i
        if tag in scope:
            return -1
    return -1


def _closed_by_start(open_tags: list[str], tag: str) -> int:
    """From which open element on a start tag closes what is open; the number of open elements if nothing."""
    upto = len(open_tags)
    if tag in CLOSES_P and "p" in open_tags:
        i = _find_open(open_tags, ("p",), SCOPE_TAGS)
        if i > 0:
            upto = i
    siblings = CLOSES_SIBLING.get(tag)
    if siblings:
        i = _find_open(open_tags[:upto], siblings, LIST_SCOPE_TAGS if tag in LIST_ENTRY_TAGS else SCOPE_TAGS)
        if i > 0:
            upto = i
    return upto


def _closed_by_end(open_tags: list[str], tag: str) -> int:
    """The same for an end tag: one whose element is not open, or out of reach, closes nothing."""
    if tag in TABLE_PART_TAGS:
        scope = TABLE_SCOPE_TAGS
    else:
        scope = BLOCK_SCOPE_TAGS if tag in BLOCK_TAGS else BLOCK_TAGS
    i = _find_open(open_tags, (tag,), scope)
    return i if i > 0 else len(open_tags)


def _attribute_text(value: str) -> str:
    """Decode character references; in an attribute `&name` without `;` before `=` or more letters is text."""
    return unescape(_BARE_REFERENCE.sub(lambda m: m[0] if m[1] in html5 and not m[2] else "&amp;" + m[0][1:], value))


@lru_cache(10_000)
def _read_tag(token: str) -> tuple[str | None, bool, bool, str, frozenset[str]]:
    """A tag's name, whether it is an end tag, whether it needs more than being open, its attributes and class tokens."""
    end_tag, start_tag, raw, closed = _TOKEN.match(token).groups()
    if end_tag is not None:
        return end_tag.lower(), True, False, "", frozenset()
    if not closed:  # a tag cut off by the page's end is none
        return None, False, True, "", frozenset()
    tag = start_tag.lower()
    return tag, False, tag in VOID_TAGS or tag in HIDDEN_TAGS or tag in _TEXT_END, raw, _class_tokens(raw)


def _class_tokens(raw: str) -> frozenset[str]:
    if not raw or "class" not in raw.lower():
        return frozenset()
    for name, double, single, bare in _ATTR.findall(raw):
        if name.lower() == "class":
            value = double or single or bare
            return frozenset(_CLASS.findall(unescape(value) if "&" in value else value))
    return frozenset()


def _attributes(raw: str) -> dict[str, str]:
    """Attribute values by lower-case name; the first of a repeated name counts."""
    attrs: dict[str, str] = {}
    for name, double, single, bare in _ATTR.findall(raw):
        value = double or single or bare
        attrs.setdefault(name.lower(), _attribute_text(value) if "&" in value else value)
    return attrs


def read_cards(html: str, sel: CardSelectors = DEFAULT_SELECTORS) -> list[Element]:
    """The cards of a page in document order, with the elements that their fields may read.

    Other elements are only followed while they are open, to know where cards and their parts end.
    """
    watched = _watched(sel)
    cards: list[Element] = []
    open_tags = ["#document"]
    place = Place((), (), frozenset(), False)
    places = [place]
    pos, n = 0, len(html)
    while pos < n:
        for m in _TOKEN.finditer(html, pos):
            start, stop = m.span()
            if place.readers and start > pos:
                _add_text(place, html[pos:start])
            pos = stop
            if m.lastindex is None:  # a comment or declaration
                continue
            read = _read_tag if stop - start < LONG_TAG else _read_tag.__wrapped__
            tag, ends, special, raw, classes = read(html[start:stop])
            if ends:
                if open_tags[-1] == tag:
                    open_tags.pop()
                    places.pop()
                    place = places[-1]
                elif tag in open_tags:
                    upto = _closed_by_end(open_tags, tag)
                    del open_tags[upto:], places[upto:]
                    place = places[-1]
                continue
            if tag in CLOSING_TAGS:
                upto = _closed_by_start(open_tags, tag)
                if upto < len(open_tags):
                    del open_tags[upto:], places[upto:]
                    place = places[-1]
            if not special and watched.isdisjoint(classes):
                open_tags.append(tag)
                places.append(place)
                continue
            if tag is None:
                continue
            inside = place
            if not watched.isdisjoint(classes) and not place.in_template:
                el = Element(tag, raw, classes, place.around)
                for card in place.cards:
                    card.parts.append(el)
                within = place.cards
                if sel.card in classes:
                    cards.append(el)
                    within += (el,)
                inside = Place(within, place.readers + (el,), place.around | (classes & watched), False)
            if tag in HIDDEN_TAGS:
                inside = inside._replace(readers=(), in_template=inside.in_template or tag == "template")
            if tag not in VOID_TAGS:
                open_tags.append(tag)
                places.append(inside)
                place = inside
            if tag in _TEXT_END:
                close = _TEXT_END[tag].search(html, pos)
                stop = n if close is None else close.start()
                _add_text(place, html[pos:stop], raw=tag in RAW_TEXT_TAGS)
                pos = stop
                break
        else:
            _add_text(place, html[pos:])
            break
    return cards


def _add_text(place: Place, data: str, raw: bool = False) -> None:
    if data and place.readers:
        text = unescape(data) if "&" in data and not raw else data
        for el in place.readers:
            el.texts.append(text)


def _text_of(el: Element | None) -> str | None:
    return None if el is None else el.text()


def _wanted(sel: CardSelectors) -> list[tuple[str, str | None, str | None]]:
    """(class token, required tag, required ancestor class) of each element a card field reads."""
    return [
        (sel.title, sel.title_tag, None),
        (sel.fraction, None, sel.current_price),
        (sel.cents, None, sel.current_price),
        (sel.fraction, None, sel.previous_price),
        (sel.cents, None, sel.previous_price),
        (sel.seller, None, None),
        (sel.image, sel.image_tag, None),
        (sel.highlight, None, None),
        (sel.countdown, None, None),
    ]


@lru_cache
def _watched(sel: CardSelectors) -> frozenset[str]:
    """All class tokens that the selectors name."""
    return frozenset([sel.card, sel.current_price, sel.previous_price, *(token for token, _, _ in _wanted(sel))])


def card_fields(card: Element, sel: CardSelectors = DEFAULT_SELECTORS) -> tuple:
    """The raw fields of one card, in the order of `CARD_FIELDS`.

    One walk over the card's parts finds the first element matching each
    field's selector (descendant of the card, whole class token, optional tag
    and ancestor class).
    """
    wanted = _wanted(sel)
    found: list[Element | None] = [None] * len(wanted)
    missing = len(wanted)
    for el in card.parts:
        for i, (token, tag, under) in enumerate(wanted):
            if found[i] is None and token in el.classes and (tag is None or el.tag == tag):
                if under is None or under in el.around:
                    found[i] = el
                    missing -= 1
        if missing == 0:
            break
    title, frac, cents, pfrac, pcents, seller, img, highlight, countdown = found
    return (
        _text_of(title),
        None if title is None else title.attrs.get("href"),
        _text_of(frac),
        _text_of(cents),
        _text_of(pfrac),
        _text_of(pcents),
        _text_of(seller),
        None if img is None else img.attrs.get("data-src"),
        None if img is None else img.attrs.get("src"),
        _text_of(highlight),
        _text_of(countdown),
    )


def page_cards(html: str | None, sel: CardSelectors = DEFAULT_SELECTORS) -> list[tuple[int, tuple]]:
    """(card_pos, fields) for every card of a page; a card that fails is skipped.

    card_pos counts all cards in document order, so a skipped card keeps its slot.
    """
    if not html:
        return []
    out = []
    for pos, el in enumerate(read_cards(html, sel)):
        try:
            out.append((pos, card_fields(el, sel)))
        except Exception:
            # One broken card must not lose the rest of its page.
            continue
    return out


def split_pages(batches: Iterator[pa.RecordBatch], sel: CardSelectors = DEFAULT_SELECTORS) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: page rows in; out comes each page's row without its `html`, then a row per card.

    Card rows repeat their page's columns and add `card_pos` and the card fields, which are null on the page's own row.
    About PARSED_AT_ONCE bytes of HTML are parsed before their rows are given out, so memory
    does not grow with the pages in a batch.
    """
    for batch in batches:
        for part in _parts(batch):
            yield _split_batch(part, sel)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose HTML has about PARSED_AT_ONCE bytes in all, or a single larger page."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
        if size and size + (length or 0) > PARSED_AT_ONCE:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    yield batch.slice(start)


def _split_batch(batch: pa.RecordBatch, sel: CardSelectors) -> pa.RecordBatch:
    no_card = (None,) * len(CARD_FIELDS)
    rows, positions, fields = [], [], []
    for i, html in enumerate(batch.column("html")):
        found = [(None, no_card), *page_cards(html.as_py(), sel)]
        rows += [i] * len(found)
        positions += [pos for pos, _ in found]
        fields += [card for _, card in found]
    pages = batch.drop_columns(["html"])
    columns = pages.take(pa.array(rows, pa.int64())).columns + [pa.array(positions, pa.int32())]
    columns += [pa.array([card[i] for card in fields], pa.string()) for i in range(len(CARD_FIELDS))]
    return pa.RecordBatch.from_arrays(columns, [*pages.schema.names, "card_pos", *CARD_FIELDS])
