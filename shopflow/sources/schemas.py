"""Explicit schemas of the raw tables and landing formats.

Every read passes a schema so that ids stay text and types never depend on
inference over a sample.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()

# The 23 columns of the raw event table, in table order.
RAW_EVENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("_id", S), ("time_stamp", L), ("ip", S), ("user_agent", S), ("resolution", S),
    ("user_id_db", S), ("device_id", S), ("store_id", S), ("local_time", S),
    ("current_url", S), ("referrer_url", S), ("email_address", S), ("collection", S),
    ("product_id", S), ("order_id", S), ("option", S), ("cart_products", S),
    ("utm_source", S), ("utm_medium", S), ("api_version", S),
    ("show_recommendation", S), ("recommendation", B), ("viewing_product_id", S),
]

RAW_EVENTS = T.StructType([T.StructField(n, t) for n, t in RAW_EVENT_COLUMNS])

IP_LOCATION = T.StructType([T.StructField(n, S) for n in
                            ("ip", "country_code", "country_name", "region", "city")])

IP_RANGES = T.StructType([
    T.StructField("ip_from", L), T.StructField("ip_to", L),
    T.StructField("country_code", S), T.StructField("country_name", S),
    T.StructField("region", S), T.StructField("city", S),
])

PRODUCT_PAYLOADS = T.StructType([
    T.StructField("product_id", S), T.StructField("source_url", S),
    T.StructField("url_type", S), T.StructField("crawled_at", TS),
    T.StructField("http_status", L), T.StructField("react_data", S),
])

FETCHED_PAGES = T.StructType([
    T.StructField("product_id", S), T.StructField("url", S),
    T.StructField("http_status", L), T.StructField("fetched_at", TS),
    T.StructField("html", S),
])

LANDING_FILES = T.StructType([
    T.StructField("bucket", S), T.StructField("name", S),
    T.StructField("size", L), T.StructField("time_created", TS),
])

LANDED_LINES = T.StructType([
    T.StructField("file_name", S), T.StructField("line_no", L), T.StructField("line", S),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", S), T.StructField("ip", S), T.StructField("url", S),
])

NAMED_CATALOG = T.StructType(PRODUCT_CATALOG.fields + [T.StructField("product_name", S)])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_events": RAW_EVENTS,
    "ip_location": IP_LOCATION,
    "ip_ranges": IP_RANGES,
    "product_payloads": PRODUCT_PAYLOADS,
    "fetched_pages": FETCHED_PAGES,
    "landing_files": LANDING_FILES,
    "landed_lines": LANDED_LINES,
}
