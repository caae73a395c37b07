"""Relations that must hold between queries, checked on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.functions.lookups import PRODUCT_EVENT_PRIORITY
from shopflow.plans import models
from shopflow.plans.warehouse import Warehouse
from shopflow.sources import tables


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def wh(spark, d):
    return Warehouse.from_tables(spark, d)


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_mart_line_items_add_up_to_the_fact(wh):
    fact_rows = wh.fact_sales_order_detail.count()
    assert _sum(wh.mart_revenue_summary, "total_line_items") == fact_rows
    assert _sum(wh.mart_time_trends, "total_line_items") == fact_rows


def test_currency_split_adds_up_per_place(wh):
    per_place = {tuple(r[:4]): r.total_line_items for r in wh.mart_geographic_distribution.collect()}
    split = {}
    for r in wh.mart_geographic_by_currency.collect():
        split[tuple(r[:4])] = split.get(tuple(r[:4]), 0) + r.total_line_items
    assert split == per_place


def test_one_row_per_key_keeps_every_staged_line(wh):
    assert wh.fact_one_row_per_key.count() == wh.stg_checkout_lines.count()


def test_daily_sales_counts_in_calendar_lines(wh):
    in_calendar = wh.stg_checkout_lines.where(F.col("order_date").between("2020-04-01", "2021-03-31")).count()
    assert _sum(wh.daily_sales_by_currency, "total_line_items") == in_calendar


def test_optionless_and_positional_variants(spark, d, wh):
    base = {tuple(r) for r in wh.stg_checkout_lines.collect()}
    kept = models.stg_checkout_lines_keep_optionless(spark, d)
    assert base <= {tuple(r) for r in kept.collect()}
    extra = kept.exceptAll(wh.stg_checkout_lines)
    assert extra.where(F.col("alloy_name").isNotNull() | F.col("stone_name").isNotNull()).count() == 0


def test_scan_matches_type_counts(spark, d):
    counts = {r.collection: r.event_count for r in models.event_type_counts(spark, d).collect()}
    assert models.scan_events(spark, d).count() == sum(counts.get(t, 0) for t in PRODUCT_EVENT_PRIORITY)
    assert sum(counts.values()) == tables.raw_events(spark, d).count()


def test_dimension_keys_do_not_depend_on_partitioning(spark, d):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            wh = Warehouse.from_tables(spark, d)
            results.append([sorted(map(tuple, getattr(wh, m).collect()), key=repr)
                            for m in ("dim_customer", "dim_store", "dim_location", "dim_product")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
    for rows in results[0]:
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
