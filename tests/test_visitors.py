"""Crawlers, returning customers, recommendations and options, against plain Python on made-up events."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shopflow.operators import visitors
from shopflow.operators.checkout import stg_checkout_lines
from tests.helpers import events, rows

DAY = 86_400
TYPES = ["checkout_success", "view_product_detail", "product_detail_recommendation_clicked", "view_all_recommend",
         "landing_page_recommendation_noticed", "landing_page_recommendation_visible", "view_all_recommend_visible"]


def random_events(seed, n=400, span=40 * DAY, devices="abcdefgh"):
    r = random.Random(seed)
    made = [{"_id": f"{i:04}", "device_id": r.choice([*devices, None]), "time_stamp": r.randrange(-DAY, span),
             "collection": r.choice(TYPES), "cart_products": r.choice([None, "[]"]), "store_id": r.choice([None, "", "1"]),
             "user_agent": r.choice([None, "", "Mozilla"])} for i in range(n)]
    return made, made + made[::3]


def sold(e):
    return e["collection"] == "checkout_success" and e["cart_products"] is not None


def test_peaks_match_plain_python(spark):
    unique, repeated = random_events(1, span=3 * 3_600, devices="ab")
    edge = [{"_id": f"e{t}", "device_id": "edge", "time_stamp": t, "user_agent": "SomeBOT/1.0" if t else None} for t in (0, 3_600, 7_199)]
    expected = []
    for device in ("a", "b", "edge"):
        times = [e["time_stamp"] for e in unique + edge if e["device_id"] == device]
        peak = max(sum(t <= u < t + 3_600 for u in times) for t in times)
        expected.append((device, len(times), peak, device == "edge", device == "edge" or peak > 40))
    got = visitors.find_automated_devices(events(spark, repeated + edge), max_per_hour=40)
    assert rows(got) == sorted(expected, key=repr)
    assert [r for r in rows(got) if r[0] == "edge"] == [("edge", 3, 2, True, True)]


def test_stretches_over_any_full_hour_are_counted_once(spark):
    hours = [-25, -24, -7, -6, -1, 0, 1, 5, 6, 7, 23, 24, 30]
    made = [{"_id": f"{h} {s}", "device_id": f"over {h}", "time_stamp": 3_600 * h + s} for h in hours for s in (-3_599, -1, 0, 0, 1, 3_598, 3_599)]
    odd = [{"_id": "x", "device_id": "over 0"}, {"_id": "y", "device_id": "never"}, {"_id": "z", "device_id": "", "time_stamp": 1}]
    got = visitors.find_automated_devices(events(spark, made + made[::2] + odd))
    assert rows(got) == sorted([(f"over {h}", 6, 4, False, False) for h in hours] + [("", 1, 1, False, False)], key=repr)


def test_other_devices_and_unknown_ones_keep_their_events(spark):
    made = events(spark, [{"_id": "1", "device_id": "bot"}, {"_id": "2", "device_id": "d"}, {"_id": "3"}])
    assert rows(visitors.without_devices(made, made.where("device_id = 'bot'")), "_id") == [("2",), ("3",)]


def test_retention_matches_plain_python(spark):
    unique, repeated = random_events(2, n=60)
    owner = {d: "a" if d in "abc" else d for d in "abcdefgh"}
    weeks, bought = defaultdict(set), set()
    for e in unique:
        if e["device_id"]:
            day = dt.date(1970, 1, 1) + dt.timedelta(e["time_stamp"] // DAY)
            week = day - dt.timedelta((day.weekday() + 1) % 7)
            weeks[owner[e["device_id"]]].add(week)
            if sold(e):
                bought.add((owner[e["device_id"]], week))
    size, active, buyers = defaultdict(int), defaultdict(int), defaultdict(int)
    for customer, seen in weeks.items():
        size[min(seen)] += 1
        for week in seen:
            cell = min(seen), (week - min(seen)).days // 7
            active[cell] += 1
            buyers[cell] += (customer, week) in bought
    expected = [(*cell, size[cell[0]], n, buyers[cell], n / size[cell[0]]) for cell, n in active.items()]
    customers = spark.createDataFrame(list(owner.items()), "device_id string, customer_id string")
    assert rows(visitors.customer_retention_weekly(events(spark, repeated), customers)) == sorted(expected, key=repr)


def contact_of(name):
    if name in ("product_detail_recommendation_clicked", "product_view_all_recommend_clicked"):
        return 0
    if name == "view_all_recommend" or name.endswith("_recommendation_noticed"):
        return 1
    return 2 if name.endswith("_recommendation_visible") else 3


def test_recommendation_contact_counts_only_before_the_first_order(spark):
    unique, repeated = random_events(3, devices=[f"d{i}" for i in range(60)])
    history = defaultdict(list)
    for e in unique:
        if e["device_id"]:
            history[e["store_id"], e["device_id"]].append(e)
    expected = defaultdict(lambda: [0, 0])
    for (store, _), seen in history.items():
        ordered = min((e["time_stamp"] for e in seen if sold(e)), default=None)
        best = min((contact_of(e["collection"]) for e in seen if ordered is None or e["time_stamp"] < ordered), default=3)
        cell = expected[store, ("clicked", "noticed", "visible", "none")[best]]
        cell[0] += 1
        cell[1] += ordered is not None
    assert len({contact for _, contact in expected}) == 4
    assert rows(visitors.recommendation_effect(events(spark, repeated))) == sorted(
        ((*key, n, b, b / n) for key, (n, b) in expected.items()), key=repr)


def test_options_tried_and_bought(spark):
    def option(label, value):
        return {"option_label": label, "value_label": value}

    def tried(i, device, *options):
        return {"_id": i, "device_id": device, "time_stamp": 1, "collection": "select_product_option", "option": json.dumps(options)}

    cart = [{"product_id": 1, "amount": 2, "price": "1", "currency": "$", "option": [option("alloy", "gold"), option("diamond", "ruby")]},
            {"product_id": 2, "amount": None, "price": "1", "currency": "$", "option": [option("alloy", "gold")]}]
    sale = {"_id": "s", "device_id": "d", "time_stamp": 1, "collection": "checkout_success", "cart_products": json.dumps(cart)}
    made = events(spark, [
        tried("1", "d", option("alloy", "gold"), option("size", "7")), tried("1", "d", option("alloy", "gold"), option("size", "7")),
        tried("2", "e", option("alloy", "gold"), option("Alloy", "x"), option("diamond", None)), tried("3", None, option("diamond", "")),
        {**tried("4", "d"), "option": '[{"option_label": "alloy"'}, {**tried("5", "d"), "option": "{}"}, sale, sale])
    assert rows(visitors.option_demand(made, stg_checkout_lines(made))) == [
        ("alloy", "gold", 2, 1, 1, 2), ("diamond", "", 0, 0, 0, 0), ("diamond", "ruby", 0, 1, 0, 2)]


def test_no_events_give_no_rows(spark):
    none = events(spark, [{"_id": "1"}]).where(F.lit(False))
    for found in (visitors.find_automated_devices(none), visitors.recommendation_effect(none),
                  visitors.option_demand(none, stg_checkout_lines(none))):
        assert found.count() == 0
