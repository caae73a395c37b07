"""Calendar expressions matching the warehouse's date dimension."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def sunday_week(d: Column) -> Column:
    """Week of year with weeks starting on Sunday, 0-53 (days before the first
    Sunday are week 0), as strftime's %U."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def date_key(d: Column) -> Column:
    """yyyyMMdd as a number."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_epoch(F.unix_seconds(ts))
