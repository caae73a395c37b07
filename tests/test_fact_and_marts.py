"""The sales fact and the marts over it, against plain Python on whole tables."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shopflow.plans import models


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_root):
    return models._wh(spark, os.path.join(data_root, request.param))


def rows(df):
    return [r.asDict() for r in df.collect()]


def by(rows, *names):
    """Rows by the values of ``names``; a null never matches."""
    found = defaultdict(list)
    for r in rows:
        if all(r[n] is not None for n in names):
            found[tuple(r[n] for n in names)].append(r)
    return found


def matches(found, *values):
    return found.get(tuple(values)) or [{}]


def cents(x):
    return float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))


def measures(group):
    sales = [Decimal(repr(r["sales_amount"])) for r in group if r["sales_amount"] is not None]
    quantity = [r["order_qty"] for r in group if r["order_qty"] is not None]
    return {"total_orders": len({r["order_id"] for r in group} - {None}),
            "unique_customers": len({r["customer_key"] for r in group} - {None}),
            "total_line_items": len(group), "total_quantity": sum(quantity) if quantity else None,
            "total_sales_amount": cents(sum(sales)) if sales else None,
            "avg_order_value": cents(sum(sales) / len(sales)) if sales else None}


def compare(mart, fact, key_of):
    """Group the fact by ``key_of`` (a dict, or None to leave a row out) and compare with the mart."""
    groups = defaultdict(list)
    for r in fact:
        key = key_of(r)
        if key is not None:
            groups[tuple(sorted(key.items(), key=lambda x: x[0]))].append(r)
    want = [dict(key) | measures(group) for key, group in groups.items()]
    text = lambda r: repr([r[c] for c in mart.columns])
    assert sorted(map(text, rows(mart))) == sorted(map(text, want))


def test_fact_repeats_a_line_once_per_match(wh):
    customers, products = by(rows(wh.dim_customer), "device_id"), by(rows(wh.dim_product), "product_id")
    places, stores = by(rows(wh.stg_ip_location), "ip"), by(rows(wh.dim_store), "store_id")
    keys = by(rows(wh.dim_location), "country_code", "region_name", "city_name")
    days = by(rows(wh.dim_date), "full_date")
    want = []
    for line in rows(wh.stg_checkout_lines):
        located = [k for p in matches(places, line["ip"])
                   for k in matches(keys, p.get("country_code"), p.get("region_name"), p.get("city_name"))]
        want += [line | {"customer_key": c.get("customer_key"), "product_key": p.get("product_key", -1),
                         "location_key": k.get("location_key", -1), "store_key": s.get("store_key", -1),
                         "date_key": d.get("date_key", -1)}
                 for c in matches(customers, line["device_id"]) for p in matches(products, line["product_id"])
                 for k in located for s in matches(stores, line["store_id"]) for d in matches(days, line["order_date"])]
    fact = wh.fact_sales_order_detail
    text = lambda r: repr([r[c] for c in fact.columns])
    assert sorted(map(text, rows(fact))) == sorted(map(text, want))


def test_marts_aggregate_the_fact(wh):
    fact = rows(wh.fact_sales_order_detail)
    days, products = by(rows(wh.dim_date), "date_key"), by(rows(wh.dim_product), "product_key")
    places, stores = by(rows(wh.dim_location), "location_key"), by(rows(wh.dim_store), "store_key")
    of = lambda found, r, key, names: {n: matches(found, r[key])[0].get(n) for n in names}
    known = lambda values: {n: "Unknown" if v is None else v for n, v in values.items()}
    money = lambda r: {n: r[n] for n in ("currency", "currency_name")}
    day = lambda r, *more: {"order_date": matches(days, r["date_key"])[0].get("full_date")} | of(
        days, r, "date_key", ("year", "month", "month_name", "week_of_year", *more))

    compare(wh.mart_revenue_summary, fact, lambda r: day(r) | money(r) | known(
        of(products, r, "product_key", ("category_name", "product_type", "gender"))
        | of(places, r, "location_key", ("country_name", "region_name")) | of(stores, r, "store_key", ("store_country",))
        | {"metal_type": r["alloy_name"], "stone_type": r["stone_name"]}))
    compare(wh.mart_time_trends, fact, lambda r: day(r, "day_of_week", "day_name", "is_weekend") | money(r)
            | of(stores, r, "store_key", ("store_country",)))
    place = lambda r: of(places, r, "location_key", ("country_code", "country_name", "region_name", "city_name"))
    compare(wh.mart_geographic_distribution, fact, lambda r: place(r) if place(r)["country_name"] is not None else None)
    compare(wh.mart_product_performance, fact, lambda r: None if (r["product_key"],) not in products else of(
        products, r, "product_key", ("product_id", "product_name", "category_name", "product_type", "gender",
                                     "collection_name", "base_price", "min_price", "max_price"))
        | of(days, r, "date_key", ("year", "month", "month_name")) | {"metal_type": r["alloy_name"], "stone_type": r["stone_name"]})


def test_fanout_report_counts_the_fact_without_building_it(wh):
    lines, fact = rows(wh.stg_checkout_lines), rows(wh.fact_sales_order_detail)
    got = wh.fact_fanout_report.first()
    assert (got.staged_lines, got.fact_rows, got.extra_rows) == (len(lines), len(fact), len(fact) - len(lines))
    assert (got.staged_sales, got.fact_sales) == (measures([r | {"customer_key": None} for r in lines])["total_sales_amount"],
                                                  measures(fact)["total_sales_amount"])
