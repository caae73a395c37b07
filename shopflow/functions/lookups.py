"""Fixed lookup tables of the shop, as literal maps (kept JVM-side, no join)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# Currency symbol -> currency name, exact and case-sensitive after trimming.
# The Serbian dinar entry begins with a space, so it never matches trimmed input.
CURRENCY_NAMES: dict[str, str] = {
    "€": "Euro",
    "£": "British Pound",
    "$": "US Dollar",
    "kr": "Scandinavian Krone",
    "CHF": "Swiss Franc",
    "AU $": "Australian Dollar",
    "CAD $": "Canadian Dollar",
    "Kč": "Czech Koruna",
    "Ft": "Hungarian Forint",
    "zł": "Polish Zloty",
    "MXN $": "Mexican Peso",
    "SGD $": "Singapore Dollar",
    "CLP": "Chilean Peso",
    "лв.": "Bulgarian Lev",
    "kn": "Croatian Kuna",
    "NZD $": "New Zealand Dollar",
    "₺": "Turkish Lira",
    "COP $": "Colombian Peso",
    "PEN S/.": "Peruvian Sol",
    "₱": "Philippine Peso",
    " din.": "Serbian Dinar",
    "HKD $": "Hong Kong Dollar",
    "₫": "Vietnamese Dong",
    "GTQ Q": "Guatemalan Quetzal",
    "Lei": "Romanian Leu",
    "CRC ₡": "Costa Rican Colon",
    "USD $": "US Dollar",
    "￥": "Japanese Yen",
    "₹": "Indian Rupee",
    "UYU": "Uruguayan Peso",
    "₲": "Paraguayan Guarani",
    "DOP $": "Dominican Peso",
    "BOB Bs": "Bolivian Boliviano",
    "R$": "Brazilian Real",
}

# Store domain suffix -> store country; other suffixes pass through unchanged.
STORE_COUNTRIES: dict[str, str] = {
    "com": "United States",
    "de": "Germany",
    "co.uk": "United Kingdom",
    "fr": "France",
    "it": "Italy",
    "es": "Spain",
    "nl": "Netherlands",
    "at": "Austria",
    "ch": "Switzerland",
    "com.au": "Australia",
    "ca": "Canada",
}

# Product event types in the order that decides a product's first sighting.
PRODUCT_EVENT_PRIORITY: list[str] = [
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "add_to_cart_action",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
    "product_view_all_recommend_clicked",
]


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Exact lookup of ``key`` in a literal map; null when absent or key is null."""
    return F.try_element_at(map_literal(mapping), key)
