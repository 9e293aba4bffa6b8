"""A plain sequential model of the collection job, for testing the Spark jobs.

It re-derives every offer rule from raw card fields in ordinary Python and walks
each run page by page with a seen-key set, one run at a time, then merges runs
one after another. It is slow and simple on purpose.
"""

from __future__ import annotations

import re
from decimal import Decimal
from fractions import Fraction

MARKERS = (
    "account-verification",
    "suspicious-traffic",
    "suspicious_traffic",
    "Para continuar, acesse sua conta",
)


def price(fraction, cents):
    """The amount in cents is one number: all digits of the fraction, then two of the cents."""
    whole = re.findall("[0-9]", fraction or "")
    total = int("".join(whole + (re.findall("[0-9]", cents or "") + ["0", "0"])[:2]))
    return Decimal(total).scaleb(-2) if whole and total < 10**18 else None


def item_id(url):
    """Catalogue ids win over listing ids, wherever they stand."""
    ids = re.findall("/p/(MLB[0-9]+)", url or "") + re.findall("MLB-[0-9]{6,}", url or "")
    return ids[0] if ids else None


def seller(text):
    prefixed = re.fullmatch("por (.*)", text or "", re.I | re.S)
    return (prefixed[1].strip() or None) if prefixed else text


def image(data_src, src):
    chosen = data_src or src or "data:"
    return None if chosen.startswith("data:") else chosen


def badge(*texts):
    offers = [" ".join(t.upper().split()) for t in texts if t and "OFERTA" in t.upper()]
    return offers[0] if offers else None


def discount(original, current):
    if original is None or not original > current:
        return None
    exact = Fraction(original - current) * 100 / Fraction(original)
    return round(float(exact), 2)


def key(item, p):
    return f"mercado_livre_{item}_{p:.2f}"


def category(source, names):
    parameters = re.split("[?&]", source or "")[1:]
    ids = [m[1] for m in (re.match("category=(MLB[0-9]+)", p) for p in parameters) if m]
    return (ids[0], names.get(ids[0], ids[0])) if ids else ("GERAL", "Ofertas (geral)")


def offers_from_cards(cards, names):
    """Valid offers (dicts) from raw card rows (dicts)."""
    out = []
    for c in cards:
        p = price(c["price_fraction"], c["price_cents"])
        iid = item_id(c["url"])
        if c["title"] is None or not c["url"] or iid is None or p is None:
            continue
        op = price(c["previous_fraction"], c["previous_cents"])
        cat, cat_name = category(c["source"], names)
        out.append(
            dict(
                c,
                marketplace="mercado_livre",
                item_id=iid,
                price=p,
                original_price=op,
                discount_percent=discount(op, p),
                seller=seller(c["seller_text"]),
                image_url=image(c["image_data_src"], c["image_src"]),
                currency="BRL",
                category=cat,
                category_name=cat_name,
                promotion_type=badge(c["highlight"], c["countdown"]),
                dedupe_key=key(iid, p),
            )
        )
    return out


def walk_run(pages, offers_by_capture):
    """Visited pages [(source_idx, page, capture_id, stops)] and kept offers of one run.

    `pages` maps (source_idx, page) to (capture_id, status_code).
    """
    seen: set[str] = set()
    visited = []
    kept = []
    for src in sorted({s for s, _ in pages}):
        p = 1
        while (src, p) in pages:
            cid, status = pages[(src, p)]
            offers = offers_by_capture.get(cid, [])
            keys = {o["dedupe_key"] for o in offers}
            new_keys = keys - seen
            stops = status != 200 or not offers or not new_keys
            visited.append((src, p, cid, stops))
            kept.extend(o for o in offers if o["dedupe_key"] in new_keys)
            if stops:
                break
            seen |= new_keys
            p += 1
    return visited, kept
