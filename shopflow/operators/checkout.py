"""Checkout events to staged cart lines.

A checkout-success event carries its cart as JSON text: an array of lines, each with
a product, an amount, a local-format price, a currency symbol and an array of
options (metal, stone, size). Staging explodes the cart, pivots the alloy and
diamond options into columns, merges equal lines of one event, cleans event
fields, names currencies and reads prices.

Everything is built-in expressions over one VARIANT parse per cart, so the whole
chain runs in whole-stage codegen with one shuffle (the line merge), whose map-side
partial aggregation already collapses repeated raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions import json as J
from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.functions.lookups import CURRENCY_NAMES, lookup
from shopflow.functions.prices import parse_price
from shopflow.functions.text import blank_to_null

CHECKOUT = "checkout_success"

# Event-level columns carried by every staged line.
EVENT_COLUMNS = ["event_id", "order_id", "ip", "device_id", "email_address", "store_id",
                 "time_stamp", "local_time", "current_url"]
LINE_KEY = ["product_id", "order_qty", "price_raw", "currency"]

STAGED_COLUMNS = ["event_id", "order_id", "ip", "device_id", "email_address", "store_id",
                  "event_timestamp", "order_date", "local_time", "current_url", "product_id",
                  "order_qty", "currency", "currency_name", "alloy_name", "alloy_id",
                  "stone_name", "stone_id", "sales_amount"]


def filter_checkouts(events: DataFrame) -> DataFrame:
    """Raw checkout-success events (exact type match) whose cart is not null."""
    return events.where((F.col("collection") == F.lit(CHECKOUT)) & F.col("cart_products").isNotNull())


def _cart_elements(checkouts: DataFrame, extra: list[str]) -> DataFrame:
    """One row per cart element with its 0-based position and the element as VARIANT."""
    return checkouts.select(
        F.col("_id").alias("event_id"), *extra,
        F.posexplode(J.parse_array(F.col("cart_products"))).alias("line_position", "line"),
    ).withColumn("line_position", F.col("line_position").cast("long"))


def _line_fields(line: Column) -> list[Column]:
    return [
        J.member_text(line, "product_id").alias("product_id"),
        J.member_text(line, "amount").try_cast("long").alias("order_qty"),
        J.member_text(line, "price").alias("price_raw"),
        J.member_text(line, "currency").alias("currency"),
    ]


def explode_cart_lines(events: DataFrame) -> DataFrame:
    """One row per cart element: event_id, raw order_id, product_id, order_qty,
    price_raw, currency. A cart that is not a JSON array gives no rows."""
    elements = _cart_elements(filter_checkouts(events), ["order_id"])
    return elements.select("event_id", "order_id", *_line_fields(F.col("line")))


def _max_option(label: str, field: str) -> Column:
    return F.max(F.when(F.col("option_label") == F.lit(label), F.col(field)))


def _pivoted_lines(events: DataFrame, *, keep_optionless: bool, by_position: bool,
                   event_columns: list[str]) -> DataFrame:
    """Cart lines with their options exploded and pivoted, merged per group."""
    extra = [c for c in event_columns if c != "event_id"]
    elements = _cart_elements(filter_checkouts(events), extra)
    line = F.col("line")
    options = J.key(line, "option")
    opt_array = F.when(J.is_nonempty_array(options), J.as_array(options))
    explode = F.explode_outer if keep_optionless else F.explode
    exploded = elements.select(
        *event_columns, "line_position", *_line_fields(line),
        explode(opt_array).alias("opt"),
    ).select(
        "*",
        J.member_text(F.col("opt"), "option_label").alias("option_label"),
        J.member_text(F.col("opt"), "value_label").alias("value_label"),
        J.member_text(F.col("opt"), "value_id").alias("value_id"),
    )
    keys = list(event_columns) + (["line_position"] if by_position else []) + LINE_KEY
    return exploded.groupBy(*keys).agg(
        _max_option("alloy", "value_label").alias("alloy_name"),
        _max_option("alloy", "value_id").alias("alloy_id"),
        _max_option("diamond", "value_label").alias("stone_name"),
        _max_option("diamond", "value_id").alias("stone_id"),
    )


def pivot_line_options(events: DataFrame, keep_optionless: bool = False,
                       by_position: bool = False) -> DataFrame:
    """Merge equal cart lines of an event and pivot alloy/diamond options.

    A line contributes only when its ``option`` is a non-empty JSON array (unless
    ``keep_optionless``); equal lines of one event merge without adding quantities,
    and label and id maxima are taken separately, in string order.
    """
    pivoted = _pivoted_lines(events, keep_optionless=keep_optionless,
                             by_position=by_position, event_columns=["event_id"])
    cols = ["event_id"] + (["line_position"] if by_position else []) + LINE_KEY + [
        "alloy_name", "alloy_id", "stone_name", "stone_id"]
    return pivoted.select(*cols)


def clean_order_id(order_id: Column) -> Column:
    """Drop one trailing '.0' at the very end ('9001.0' -> '9001'; '9001.00' kept)."""
    return F.regexp_replace(order_id, r"\.0\z", "")


def clean_checkout_fields(events: DataFrame) -> DataFrame:
    """Event-level cleaning of checkout events, one row per raw row."""
    return filter_checkouts(events).select(
        F.col("_id").alias("event_id"),
        clean_order_id(F.col("order_id")).alias("order_id"),
        blank_to_null(F.col("email_address")).alias("email_address"),
        F.timestamp_seconds(F.col("time_stamp")).alias("event_timestamp"),
        utc_date_of_epoch(F.col("time_stamp")).alias("order_date"),
    )


def currency_name(currency: Column, names: dict[str, str] = CURRENCY_NAMES) -> Column:
    """Exact, case-sensitive name of a trimmed currency symbol, else 'Unknown'."""
    return F.coalesce(lookup(names, currency), F.lit("Unknown"))


def name_currencies(events: DataFrame, names: dict[str, str] = CURRENCY_NAMES) -> DataFrame:
    """One row per distinct raw currency of cart lines, with its name and line count."""
    lines = explode_cart_lines(events)
    return (lines.groupBy(F.col("currency").alias("currency_raw"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("currency_raw",
                    blank_to_null(F.col("currency_raw")).alias("currency"),
                    currency_name(blank_to_null(F.col("currency_raw")), names).alias("currency_name"),
                    "line_count"))


def normalize_prices(events: DataFrame, strict: bool = False) -> DataFrame:
    """One row per distinct raw price text of cart lines, with its number and count."""
    lines = explode_cart_lines(events)
    return (lines.groupBy("price_raw").agg(F.count(F.lit(1)).alias("line_count"))
            .select("price_raw", parse_price(F.col("price_raw"), strict).alias("sales_amount"),
                    "line_count"))


def stage_lines(pivoted: DataFrame, *, strict: bool = False,
                names: dict[str, str] = CURRENCY_NAMES, extra: list[str] | None = None) -> DataFrame:
    """Clean pivoted lines (with event columns) into the staged line layout."""
    currency = blank_to_null(F.col("currency"))
    cols = {
        "event_id": F.col("event_id"),
        "order_id": clean_order_id(F.col("order_id")),
        "ip": F.col("ip"),
        "device_id": F.col("device_id"),
        "email_address": blank_to_null(F.col("email_address")),
        "store_id": F.col("store_id"),
        "event_timestamp": F.timestamp_seconds(F.col("time_stamp")),
        "order_date": utc_date_of_epoch(F.col("time_stamp")),
        "local_time": F.col("local_time"),
        "current_url": F.col("current_url"),
        "product_id": F.col("product_id"),
        "order_qty": F.col("order_qty"),
        "currency": currency,
        "currency_name": currency_name(currency, names),
        "alloy_name": F.col("alloy_name"),
        "alloy_id": F.col("alloy_id"),
        "stone_name": F.col("stone_name"),
        "stone_id": F.col("stone_id"),
        "sales_amount": parse_price(F.col("price_raw"), strict),
    }
    selected = [cols[c].alias(c) for c in STAGED_COLUMNS]
    if extra:
        selected = selected[:1] + [F.col(c) for c in extra] + selected[1:]
    return pivoted.where(F.col("product_id").isNotNull()).select(*selected)


def stg_checkout_lines(events: DataFrame, *, keep_optionless: bool = False,
                       by_position: bool = False, strict: bool = False,
                       names: dict[str, str] = CURRENCY_NAMES) -> DataFrame:
    """The staged checkout lines (19 columns).

    Options: ``keep_optionless`` keeps cart lines without an option array (null
    metal and stone); ``by_position`` keeps equal lines of one cart apart by their
    0-based ``line_position``; ``strict`` raises on price text that a rule rewrites
    into something that is not a number.
    """
    pivoted = _pivoted_lines(events, keep_optionless=keep_optionless, by_position=by_position,
                             event_columns=EVENT_COLUMNS)
    return stage_lines(pivoted, strict=strict, names=names,
                       extra=["line_position"] if by_position else None)


def unparsed_prices(events: DataFrame) -> DataFrame:
    """Lines (options or not) whose price text gave no number, grouped by store,
    currency and price text, with line and distinct event counts."""
    pivoted = _pivoted_lines(events, keep_optionless=True, by_position=False,
                             event_columns=EVENT_COLUMNS)
    lines = pivoted.where(F.col("product_id").isNotNull()).select(
        "event_id", "store_id", blank_to_null(F.col("currency")).alias("currency"), "price_raw",
        parse_price(F.col("price_raw")).alias("sales_amount"))
    return (lines.where(F.col("sales_amount").isNull())
            .groupBy("store_id", "currency", "price_raw")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("event_id").alias("events")))


def rejected_checkout_events(events: DataFrame) -> DataFrame:
    """Checkout events that stage no line, with the first reason that applies:
    no_cart, bad_json, empty_cart, no_options, no_product."""
    checkouts = events.where(F.col("collection") == F.lit(CHECKOUT))
    arr = J.parse_array(F.col("cart_products"))
    good_line = F.filter(arr, lambda e: J.is_nonempty_array(J.key(e, "option"))
                         & J.member_text(e, "product_id").isNotNull())
    with_opts = F.filter(arr, lambda e: J.is_nonempty_array(J.key(e, "option")))
    reason = (F.when(F.col("cart_products").isNull(), F.lit("no_cart"))
              .when(arr.isNull(), F.lit("bad_json"))
              .when(F.size(arr) == 0, F.lit("empty_cart"))
              .when(F.size(with_opts) == 0, F.lit("no_options"))
              .when(F.size(good_line) == 0, F.lit("no_product")))
    flagged = checkouts.select(F.col("_id").alias("event_id"), "order_id", "store_id",
                               reason.alias("reason"))
    # Copies of one event are equal, so any copy represents it.
    return (flagged.where(F.col("reason").isNotNull())
            .groupBy("event_id")
            .agg(F.min("order_id").alias("order_id"), F.min("store_id").alias("store_id"),
                 F.min("reason").alias("reason")))
