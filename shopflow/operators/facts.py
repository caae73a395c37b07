"""The sales fact: staged checkout lines with their dimension keys.

By default the joins reproduce the shop's model exactly, including its fan-out:
customers are joined on device alone, stores on store id alone, and places on
three of their four columns, so a line repeats once per match. The
``fact_one_row_per_key`` variant picks one customer, store and place per key so
every staged line appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.operators.dimensions import PLACE

FACT_COLUMNS = ["event_id", "order_id", "customer_key", "product_key", "location_key", "store_key",
                "date_key", "product_id", "order_qty", "sales_amount", "currency", "currency_name",
                "alloy_name", "alloy_id", "stone_name", "stone_id", "order_date", "event_timestamp"]


def ip_places(stg_ip: DataFrame, places: DataFrame) -> DataFrame:
    """Per staged place row of an IP: the rows of ``places`` equal in country code, region
    and city (null never matches); a miss keeps the row, with nulls. Both inputs are lookup
    tables, so this is joined once here rather than after the lines have been multiplied."""
    matched = ["country_code", "region_name", "city_name"]
    staged = stg_ip.select("ip", *[F.col(c).alias(f"staged_{c}") for c in matched])
    return (staged.join(places, [F.col(f"staged_{c}") == F.col(c) for c in matched], "left")
            .drop(*[f"staged_{c}" for c in matched]))


def ip_location_keys(stg_ip: DataFrame, dim_location: DataFrame) -> DataFrame:
    """(ip, location_key) per staged place row of an IP, null where no place matches."""
    return ip_places(stg_ip, dim_location).select("ip", "location_key")


def count_copies(lines: DataFrame, parents: dict[str, DataFrame],
                 attributes: dict[str, list[str]] | None = None) -> DataFrame:
    """``lines`` with ``copies``: how many fact rows the fact's joins make of each.

    ``parents`` maps a natural key to the dimension rows that are joined on it. Each is
    reduced to the key, its wanted ``attributes`` and the number of rows (``<key>_rows``,
    null without a match), so a line repeats only where those attributes differ and the
    multiplied rows are never built. The calendar matches once at most.
    """
    copies = F.lit(1).cast("long")
    for key, parent in parents.items():
        wanted = (attributes or {}).get(key, [])
        rows = parent.groupBy(key, *wanted).agg(F.count("*").alias(f"{key}_rows"))
        lines = lines.join(rows, key, "left")
        copies = copies * F.coalesce(f"{key}_rows", F.lit(1))
    return lines.withColumn("copies", copies)


def resolve_location_keys(lines: DataFrame, stg_ip: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each line's location key in two hops (IP to staged place, place to key);
    one row per match pair, -1 when nothing matches."""
    return (lines.select("event_id", "product_id", "ip")
            .join(ip_location_keys(stg_ip, dim_location), "ip", "left")
            .select("event_id", "product_id", "ip",
                    F.coalesce(F.col("location_key"), F.lit(-1)).cast("long").alias("location_key")))


def _finish(joined: DataFrame) -> DataFrame:
    cols = {
        "customer_key": F.col("customer_key").cast("long"),
        "product_key": F.coalesce(F.col("product_key"), F.lit(-1)).cast("long"),
        "location_key": F.coalesce(F.col("location_key"), F.lit(-1)).cast("long"),
        "store_key": F.coalesce(F.col("store_key"), F.lit(-1)).cast("long"),
        "date_key": F.coalesce(F.col("date_key"), F.lit(-1)).cast("long"),
    }
    return joined.select(*[cols.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def fact_sales_order_detail(lines: DataFrame, stg_ip: DataFrame, dim_customer: DataFrame,
                            dim_product: DataFrame, dim_location: DataFrame, dim_store: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """Six left joins in the shop's order; each repeats a line once per match.
    The calendar is bounded by its day count, so it is broadcast; the other
    dimensions are left to adaptive execution, which broadcasts them only when
    their measured size is under the threshold."""
    joined = (lines
              .join(dim_customer.select("device_id", "customer_key"), "device_id", "left")
              .join(dim_product.select("product_id", "product_key"), "product_id", "left")
              .join(ip_location_keys(stg_ip, dim_location), "ip", "left")
              .join(dim_store.select("store_id", "store_key"), "store_id", "left")
              .join(F.broadcast(dim_date.select(F.col("full_date").alias("order_date"), "date_key")),
                    "order_date", "left"))
    return _finish(joined)


def _latest(lines: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per ``key``: the ``value_cols`` of its line with the greatest event time, then
    greatest event id. A max_by aggregate, so no group is ever materialised."""
    order = F.struct(F.col("event_timestamp"), F.col("event_id"))
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order)
    return (lines.where(F.col(key).isNotNull()).groupBy(key).agg(picked.alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))


def fact_one_row_per_key(lines: DataFrame, stg_ip: DataFrame, customers_keyed: DataFrame,
                         dim_product: DataFrame, dim_location: DataFrame, stores_keyed: DataFrame,
                         dim_date: DataFrame, place_match: str = "exact") -> DataFrame:
    """The fact with one row per staged line.

    Device: the (ip, e-mail) of its latest line, then the smallest customer key with
    that device and variant. Store: the URL of its latest line. Product: the
    smallest key of the id. Place: the IP's first staged place in code point order,
    nulls first, and that place's location key: the dimension row equal on all four
    place columns (``place_match="exact"``), or, as the fan-out fact matches, the
    smallest key equal on code, region and city with nulls never matching
    (``place_match="fact"``).
    """
    variant = _latest(lines, "device_id", ["ip", "email_address"])
    cust = (customers_keyed.alias("c").join(
        variant.alias("v"),
        (F.col("c.device_id") == F.col("v.device_id"))
        & F.col("c.ip").eqNullSafe(F.col("v.ip"))
        & F.col("c.email_address").eqNullSafe(F.col("v.email_address")))
        .groupBy(F.col("c.device_id").alias("device_id"))
        .agg(F.min("c.customer_key").alias("customer_key")))

    url = _latest(lines, "store_id", ["current_url"])
    store = (stores_keyed.alias("s").join(
        url.alias("u"),
        (F.col("s.store_id") == F.col("u.store_id"))
        & F.col("s.current_url").eqNullSafe(F.col("u.current_url")))
        .groupBy(F.col("s.store_id").alias("store_id"))
        .agg(F.min("s.store_key").alias("store_key")))

    product = dim_product.groupBy("product_id").agg(F.min("product_key").alias("product_key"))

    first_place = (stg_ip.groupBy("ip")
                   .agg(F.min(F.struct(*[F.col(c) for c in PLACE])).alias("_p"))
                   .select("ip", *[F.col(f"_p.{c}").alias(c) for c in PLACE]))
    loc = dim_location.alias("l")
    if place_match == "exact":
        cond = [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in PLACE]
    elif place_match == "fact":
        cond = [F.col(f"p.{c}") == F.col(f"l.{c}") for c in ("country_code", "region_name", "city_name")]
    else:
        raise ValueError(f"place_match must be 'exact' or 'fact', not {place_match!r}")
    place_key = (first_place.alias("p").join(loc, cond, "left")
                 .groupBy(F.col("p.ip").alias("ip"))
                 .agg(F.min("l.location_key").alias("location_key")))

    joined = (lines
              .join(cust, "device_id", "left")
              .join(product, "product_id", "left")
              .join(place_key, "ip", "left")
              .join(store, "store_id", "left")
              .join(F.broadcast(dim_date.select(F.col("full_date").alias("order_date"), "date_key")),
                    "order_date", "left"))
    return _finish(joined)
