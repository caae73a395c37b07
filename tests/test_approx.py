"""Approximate distinct counts stay within 5% of the exact counts (within 1 below 100)."""

import os

from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.plans import models
from shopflow.sources import tables


def _close(estimate, exact):
    if exact < 100:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_profile_against_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    events = tables.raw_events(spark, d)
    exact = {c: events.select(F.countDistinct(F.col(c).cast("string"))).first()[0] for c in events.columns}
    rows = {r.column_name: r for r in models.approx_profile_raw_events(spark, d).collect()}
    assert set(rows) == set(events.columns)
    for c, n in exact.items():
        assert _close(rows[c].distinct_estimate, n), (c, rows[c].distinct_estimate, n)
    assert rows["time_stamp"].min_date is not None and rows["ip"].min_date is None


def test_approx_daily_visitors_against_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    events = tables.raw_events(spark, d)
    day = utc_date_of_epoch(F.col("time_stamp")).alias("event_date")
    exact = {(r.event_date, r.store_id): r for r in events.groupBy(day, "store_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices"),
        F.countDistinct("ip").alias("ips")).collect()}
    got = {(r.event_date, r.store_id): r for r in models.approx_daily_visitors(spark, d).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        g = got[k]
        assert g.events == e.events
        assert _close(g.devices, e.devices) and _close(g.ips, e.ips), k
