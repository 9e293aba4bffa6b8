"""Reference card splitter on the standard library's `html.parser`, for differential tests.

Slower than the library's splitter but written independently of its tokenizer:
both must give the same cards and fields on every page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

from pricetrail.site import DEFAULT_SELECTORS, CardSelectors

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text, never markup.
RAW_TEXT_TAGS = frozenset(["script", "style"])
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
# Elements that bound the search for an open sibling to close.
SCOPE_TAGS = frozenset("ul ol table html body td th div".split())


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        cls = attrs.get("class") or ""
        self.classes = frozenset(cls.split())
        self.children: list[Element | str] = []
        self.parent = parent

    def iter(self) -> Iterator[Element]:
        """This element and its descendants, in document order."""
        stack: list[Element] = [self]
        while stack:
            node = stack.pop()
            yield node
            kids = [c for c in node.children if isinstance(c, Element)]
            stack.extend(reversed(kids))

    def texts(self) -> Iterator[str]:
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))

    def text(self) -> str | None:
        """Text nodes stripped of Unicode white space, empty ones dropped, joined by one space."""
        parts = [t.strip() for t in self.texts()]
        joined = " ".join(p for p in parts if p)
        return joined or None

    def has_ancestor_class(self, token: str) -> bool:
        node = self.parent
        while node is not None:
            if token in node.classes:
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]

    def _close_through(self, index: int) -> None:
        del self.stack[index:]

    def _find_open(self, tags: tuple[str, ...] | frozenset[str], scoped: bool) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if scoped and tag in SCOPE_TAGS:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._find_open(("p",), scoped=True)
            if i > 0:
                self._close_through(i)
        sib = CLOSES_SIBLING.get(tag)
        if sib:
            i = self._find_open(sib, scoped=True)
            if i > 0:
                self._close_through(i)
        amap: dict[str, str | None] = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = v
        parent = self.stack[-1]
        el = Element(tag, amap, parent)
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        i = self._find_open((tag,), scoped=False)
        if i > 0:
            self._close_through(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_tree(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(card: Element, token: str, tag: str | None = None, under: str | None = None):
    for el in card.iter():
        if el is card:
            continue
        if token in el.classes and (tag is None or el.tag == tag):
            if under is None or el.has_ancestor_class(under):
                return el
    return None


def _text_of(el: Element | None) -> str | None:
    return None if el is None else el.text()


def card_fields(card: Element, sel: CardSelectors = DEFAULT_SELECTORS) -> tuple:
    """The raw fields of one card, in the order of `CARD_FIELDS`."""
    title = _first(card, sel.title, tag=sel.title_tag)
    img = _first(card, sel.image, tag=sel.image_tag)
    return (
        _text_of(title),
        None if title is None else title.attrs.get("href"),
        _text_of(_first(card, sel.fraction, under=sel.current_price)),
        _text_of(_first(card, sel.cents, under=sel.current_price)),
        _text_of(_first(card, sel.fraction, under=sel.previous_price)),
        _text_of(_first(card, sel.cents, under=sel.previous_price)),
        _text_of(_first(card, sel.seller)),
        None if img is None else img.attrs.get("data-src"),
        None if img is None else img.attrs.get("src"),
        _text_of(_first(card, sel.highlight)),
        _text_of(_first(card, sel.countdown)),
    )


def page_cards(html: str | None, sel: CardSelectors = DEFAULT_SELECTORS) -> list[tuple[int, tuple]]:
    """(card_pos, fields) for every card of a page; a card that fails is skipped.

    card_pos counts all cards in document order, so a skipped card keeps its slot.
    """
    if not html:
        return []
    root = parse_tree(html)
    out = []
    pos = 0
    for el in root.iter():
        if sel.card in el.classes:
            try:
                out.append((pos, card_fields(el, sel)))
            except Exception:
                # One broken card must not lose the rest of its page.
                pass
            pos += 1
    return out
