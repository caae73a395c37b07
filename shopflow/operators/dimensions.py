"""Dimensions of the sales star schema.

Keys are dense and follow the natural-key string order, nulls first; ties are
broken on the remaining columns so a rebuild gives the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.calendar import date_key, sunday_week
from shopflow.functions.lookups import STORE_COUNTRIES, lookup
from shopflow.functions.text import regex_literal
from shopflow.operators.keys import dense_key
from shopflow.operators.staging import PRODUCT_COLUMNS, standardize_products

PLACE = ["country_code", "country_name", "region_name", "city_name"]
CUSTOMER_COLUMNS = ["customer_key", "device_id", "ip_hashed", "email_hashed", "has_email"] + PLACE
DATE_COLUMNS = ["date_key", "full_date", "year", "quarter", "month", "month_name", "week_of_year",
                "day_of_month", "day_of_week", "day_name", "is_weekend"]
CALENDAR_START = "2020-04-01"
CALENDAR_DAYS = 365


def mask_columns(ip: F.Column, email: F.Column) -> list[F.Column]:
    """Hex MD5 of IP (null stays null) and of e-mail (null hashes ''), and a flag.
    Unsalted MD5 of an IPv4 address can be reversed by enumeration: this hides
    values from casual view only and is not anonymisation."""
    return [F.md5(ip).alias("ip_hashed"),
            F.md5(F.coalesce(email, F.lit(""))).alias("email_hashed"),
            email.isNotNull().alias("has_email")]


def mask_pii(lines: DataFrame) -> DataFrame:
    """Staged lines with IP and e-mail replaced by hashes and a presence flag."""
    return lines.select("event_id", "product_id", "device_id",
                        *mask_columns(F.col("ip"), F.col("email_address")))


def customer_rows(lines: DataFrame, stg_ip: DataFrame) -> DataFrame:
    """Customer rows without keys: each distinct device, IP and e-mail at each staged place of the IP."""
    variants = (lines.where(F.col("device_id").isNotNull())
                .select("device_id", "ip", "email_address").distinct())
    return variants.join(stg_ip.select("ip", *PLACE), "ip", "left")


def customers_keyed(lines: DataFrame, stg_ip: DataFrame) -> DataFrame:
    """Customer rows keyed, still holding the raw ip and email_address."""
    return dense_key(customer_rows(lines, stg_ip), ["device_id", "ip", "email_address"] + PLACE, "customer_key")


def dim_customer(lines: DataFrame, stg_ip: DataFrame) -> DataFrame:
    """One row per distinct (device, IP, e-mail) of checkouts and each staged place
    of that IP, masked, keyed in device order."""
    keyed = customers_keyed(lines, stg_ip)
    return keyed.select("customer_key", "device_id",
                        *mask_columns(F.col("ip"), F.col("email_address")), *PLACE)


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Standardized distinct products, keyed in product id string order."""
    return dense_key(standardize_products(stg_products), PRODUCT_COLUMNS, "product_key") \
        .select("product_key", *PRODUCT_COLUMNS)


def location_rows(stg_ip: DataFrame) -> DataFrame:
    """Distinct places with a country code, without keys."""
    return stg_ip.where(F.col("country_code").isNotNull()).select(*PLACE).distinct()


def dim_location(stg_ip: DataFrame) -> DataFrame:
    """Distinct places with a country code, keyed by code, region, city, name."""
    return dense_key(location_rows(stg_ip), ["country_code", "region_name", "city_name", "country_name"],
                     "location_key").select("location_key", *PLACE)


def store_domain(url: F.Column, brand: str = "shop") -> F.Column:
    """The [a-z.] run between 'www.<brand>.' and the next '/', null without a match."""
    pattern = r"www\." + regex_literal(brand) + r"\.([a-z.]+)/"
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))


def store_country(domain: F.Column) -> F.Column:
    """Country of a store domain suffix; unknown suffixes pass through."""
    return F.coalesce(lookup(STORE_COUNTRIES, domain), domain)


def store_rows(lines: DataFrame, brand: str = "shop") -> DataFrame:
    """Each distinct store and checkout URL with its domain and country, without keys."""
    pairs = lines.where(F.col("store_id").isNotNull()).select("store_id", "current_url").distinct()
    domain = store_domain(F.col("current_url"), brand)
    return pairs.select("*", domain.alias("store_domain"), store_country(domain).alias("store_country"))


def stores_keyed(lines: DataFrame, brand: str = "shop") -> DataFrame:
    """Store rows keyed, still holding the checkout URL."""
    return dense_key(store_rows(lines, brand), ["store_id", "current_url"], "store_key").select(
        "store_key", "store_id", "current_url", "store_domain", "store_country")


def dim_store(lines: DataFrame, brand: str = "shop") -> DataFrame:
    """One row per distinct (store, checkout URL), with domain and country."""
    return stores_keyed(lines, brand).drop("current_url")


def store_country_from_url(events: DataFrame, brand: str = "shop") -> DataFrame:
    """Per distinct page URL: domain suffix, store country and number of rows."""
    urls = events.where(F.col("current_url").isNotNull()).groupBy("current_url").agg(
        F.count(F.lit(1)).alias("url_count"))
    domain = store_domain(F.col("current_url"), brand)
    return urls.select("current_url", domain.alias("store_domain"),
                       store_country(domain).alias("store_country"), "url_count")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar: one row per day from ``start`` for ``days`` days. Weeks start on
    Sunday (0-53) and day_of_week is 1 for Sunday."""
    dt.date.fromisoformat(start)  # fail early on a malformed start date
    d = F.col("full_date")
    return (spark.range(days)
            .select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))
            .select(date_key(d).alias("date_key"), d,
                    F.year(d).cast("long").alias("year"), F.quarter(d).cast("long").alias("quarter"),
                    F.month(d).cast("long").alias("month"), F.date_format(d, "MMMM").alias("month_name"),
                    sunday_week(d).alias("week_of_year"), F.dayofmonth(d).cast("long").alias("day_of_month"),
                    F.dayofweek(d).cast("long").alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
                    F.dayofweek(d).isin(1, 7).alias("is_weekend")))
