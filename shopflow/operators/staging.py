"""Staging of geolocation rows and crawled product payloads, and product standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.functions import json as J
from shopflow.functions.prices import decimal_or_null
from shopflow.functions.text import ustrip

STG_IP_COLUMNS = ["ip", "country_code", "country_name", "region_name", "city_name"]

# react_data key -> staged column, in output order.
PRODUCT_FIELDS = [
    ("name", "product_name"), ("sku", "sku"), ("category_name", "category_name"),
    ("product_type", "product_type"), ("price", "base_price"), ("min_price", "min_price"),
    ("max_price", "max_price"), ("collection", "collection_name"), ("gender", "gender"),
    ("store_code", "store_code"), ("gold_weight", "gold_weight"), ("attribute_set", "attribute_set"),
]
NUMERIC_PRODUCT_FIELDS = {"base_price", "min_price", "max_price"}
PRODUCT_COLUMNS = ["product_id"] + [c for _, c in PRODUCT_FIELDS]


def stg_ip_location(ip_location: DataFrame) -> DataFrame:
    """Rows with an IP; place fields stripped of Unicode white space, code upper-cased.
    The IP itself is kept as loaded."""
    return ip_location.where(F.col("ip").isNotNull()).select(
        "ip",
        F.upper(ustrip(F.col("country_code"))).alias("country_code"),
        ustrip(F.col("country_name")).alias("country_name"),
        ustrip(F.col("region")).alias("region_name"),
        ustrip(F.col("city")).alias("city_name"),
    )


def stg_products(payloads: DataFrame) -> DataFrame:
    """Twelve scalar fields of each payload with a product id (one JSON parse per row).
    Prices are read as decimal numbers; gold weight stays text."""
    doc = J.parse_literal(F.col("react_data"))
    cols = [F.col("product_id")]
    for key, name in PRODUCT_FIELDS:
        text = J.member_text(doc, key)
        cols.append((decimal_or_null(text) if name in NUMERIC_PRODUCT_FIELDS else text).alias(name))
    return payloads.where(F.col("product_id").isNotNull()).select(*cols)


def standardize_products(staged: DataFrame) -> DataFrame:
    """Distinct staged rows with the shop's standards: unknown category and type,
    three genders (lower-cased, not trimmed), gold weight as a number."""
    gender = F.lower(F.col("gender"))
    cols = {
        "category_name": F.coalesce(F.col("category_name"), F.lit("Unknown")),
        "product_type": F.when(F.col("product_type").isin("-1", "--_select_--"), F.lit("Unknown"))
                         .otherwise(F.col("product_type")),
        "gender": F.when(gender == "women", F.lit("Women")).when(gender == "men", F.lit("Men"))
                   .otherwise(F.lit("Unisex")),
        "gold_weight": decimal_or_null(F.col("gold_weight")),
    }
    return staged.distinct().select(*[cols.get(c, F.col(c)).alias(c) for c in PRODUCT_COLUMNS])
