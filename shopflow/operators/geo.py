"""IP geolocation as a distributed as-of merge.

Addresses and the starts of ranges are sorted together within each /16 block, and the last
range that has started is carried forward to the addresses after it. Ranges are disjoint, so
that range is the only one that can hold the address. A block is read once, however many
ranges it has. Ranges are repeated for each block they touch, which adds at most 65,536 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.functions.ipv4 import ipv4_to_long

PLACE_OUT = ["country_code", "country_name", "region", "city"]


def distinct_ips(events: DataFrame) -> DataFrame:
    """Distinct non-null IP text of events, compared exactly ('' is kept)."""
    return events.where(F.col("ip").isNotNull()).select("ip").distinct()


def resolve_ips(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every candidate with its range (null columns when unresolved) and a
    ``reason``: null when located, 'invalid' for text that is not a dotted IPv4
    literal, 'not_found' for a valid address in no range."""
    # Text that is no address gets one of many blocks that no range has, so that such rows
    # do not all meet in one task.
    nowhere = -1 - F.pmod(F.xxhash64("ip"), F.lit(65_536))
    # Each column is wrapped, so that a null one is carried forward too, and columns that
    # the caller does not use are not read.
    held = ["ip_to", *PLACE_OUT]
    starts = (ranges.withColumn("block", F.explode(F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))))
              .select("block", F.greatest("ip_from", F.shiftleft("block", 16)).alias("at"), *[F.struct(c).alias(c) for c in held]))
    addresses = candidates.where("ip is not null").select("ip", ipv4_to_long(F.col("ip")).alias("at")).select(
        F.coalesce(F.shiftright("at", 16), nowhere).alias("block"), "at", "ip")
    # A range that starts at an address comes before it.
    so_far = (Window.partitionBy("block").orderBy("at", F.col("ip").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = addresses.unionByName(starts, allowMissingColumns=True).select(
        "ip", "at", *[F.last(c, ignorenulls=True).over(so_far)[c].alias(c) for c in held]).where("ip is not null")
    found = F.coalesce(F.col("ip_to") >= F.col("at"), F.lit(False))
    reason = F.when(F.col("at").isNull(), "invalid").when(~found, "not_found")
    return merged.select("ip", *[F.when(found, F.col(c)).alias(c) for c in PLACE_OUT], reason.alias("reason"))


def located(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNull()).select("ip", *PLACE_OUT)


def rejects(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select("ip", "reason")


def geolocation_coverage(resolved: DataFrame) -> DataFrame:
    """One row: candidates, located, errors and coverage percentage."""
    total = F.count(F.lit(1))
    ok = F.count(F.when(F.col("reason").isNull(), F.lit(1)))
    return resolved.agg(total.cast("long").alias("total_ips"), ok.cast("long").alias("located_ips")).select(
        "total_ips", "located_ips", (F.col("total_ips") - F.col("located_ips")).alias("error_ips"),
        F.when(F.col("total_ips") > 0, F.col("located_ips") * 100.0 / F.col("total_ips")).alias("coverage_pct"))


def top_countries(ip_location: DataFrame, k: int = 10) -> DataFrame:
    """The k country names (as stored) with the most rows; ties by name, null last."""
    order = [F.col("ip_count").desc(), F.col("country_name").asc_nulls_last()]
    counts = ip_location.groupBy("country_name").agg(F.count(F.lit(1)).alias("ip_count"))
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "country_name", "ip_count")
