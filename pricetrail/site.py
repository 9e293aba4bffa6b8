"""Site profile of the marketplace deal feeds: defaults every operator takes as parameters."""

from __future__ import annotations

from dataclasses import dataclass, field

MARKETPLACE = "mercado_livre"
CURRENCY = "BRL"
DEFAULT_MAX_PAGES = 5

# Category used for a feed URL that names no category id.
GENERAL_CATEGORY = "GERAL"
GENERAL_CATEGORY_NAME = "Ofertas (geral)"

# Badge text shown for a promotion with no badge in the reports.
NO_BADGE_LABEL = "COMUM"
# Upper-case word a badge must contain to name a promotion type.
OFFER_BADGE_WORD = "OFERTA"

# Text markers of the marketplace's login wall (case-sensitive).
WALL_MARKERS = (
    "account-verification",
    "suspicious-traffic",
    "suspicious_traffic",
    "Para continuar, acesse sua conta",
)

# HTTP statuses the fetch retry rule treats as transient.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Item id patterns: catalogue form first, then the listing form.
CATALOGUE_ID_PATTERN = r"/p/(MLB[0-9]+)"
LISTING_ID_PATTERN = r"(MLB-[0-9]{6,})"
# Category id carried by a feed URL's query string.
CATEGORY_PARAM_PATTERN = r"[?&]category=(MLB[0-9]+)"

DISPLAY_TIME_ZONE = "America/Sao_Paulo"


@dataclass(frozen=True)
class CardSelectors:
    """Class tokens (and tags) that locate a product card's fields in a feed page."""

    card: str = "poly-card"
    title_tag: str = "a"
    title: str = "poly-component__title"
    current_price: str = "poly-price__current"
    previous_price: str = "andes-money-amount--previous"
    fraction: str = "andes-money-amount__fraction"
    cents: str = "andes-money-amount__cents"
    seller: str = "poly-component__seller"
    image_tag: str = "img"
    image: str = "poly-component__picture"
    highlight: str = "poly-component__highlight"
    countdown: str = "poly-highlight-countdown__text"


DEFAULT_SELECTORS = CardSelectors()


@dataclass(frozen=True)
class SiteProfile:
    marketplace: str = MARKETPLACE
    currency: str = CURRENCY
    selectors: CardSelectors = field(default_factory=CardSelectors)
    wall_markers: tuple[str, ...] = WALL_MARKERS
