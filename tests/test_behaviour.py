"""Visits, funnels, carts, campaigns and customers, against answers worked out by hand or in plain Python."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from shopflow.operators import behaviour
from tests.helpers import events, rows

DAY = 86_400


def seconds(column):
    return F.unix_seconds(column)


def test_conversion_counts_devices_and_cleaned_orders(spark):
    sale = {"collection": "checkout_success", "cart_products": "[]", "store_id": "1", "time_stamp": 5}
    got = rows(behaviour.store_conversion_daily(events(spark, [
        {"_id": "a", "device_id": "d", "order_id": "9001", **sale}, {"_id": "b", "device_id": "d", "order_id": "9001.0", **sale},
        {"_id": "c", "device_id": "e", "store_id": "1", "time_stamp": DAY - 1, "collection": "x", "order_id": "7"},
        {"_id": "d", "time_stamp": DAY, "collection": "x"}])), F.datediff("event_date", F.lit("1970-01-01")),
        "store_id", "visitors", "orders", "conversion_rate")
    assert got == [(0, "1", 2, 1, 0.5), (1, None, 0, 0, None)]


def lines(spark, values):
    """Staged lines made up for the test: (order, device, product, seconds)."""
    return (spark.createDataFrame(values, "order_id string, device_id string, product_id string, s bigint")
            .withColumn("event_timestamp", F.timestamp_seconds("s")).withColumn("order_date", F.to_date("event_timestamp")))


def test_funnel_stages_are_independent(spark):
    made = events(spark, [
        {"_id": "a", "collection": "view_product_detail", "time_stamp": 1, "device_id": "d", "product_id": "p"},
        {"_id": "a", "collection": "view_product_detail", "time_stamp": 1, "device_id": "d", "product_id": "p"},
        {"_id": "b", "collection": "add_to_cart_action", "time_stamp": 1, "device_id": "e", "product_id": "", "viewing_product_id": "p"},
        {"_id": "c", "collection": "view_product_detail", "time_stamp": 1, "product_id": "q"},
        {"_id": "d", "collection": "view_product_detail", "time_stamp": 1, "device_id": "d", "product_id": ""}])
    got = rows(behaviour.product_event_funnel(made, lines(spark, [("1", "f", "p", 9), ("1", "g", "p", 9), ("2", "g", "", 9)])).drop("event_date"))
    assert got == [("p", 1, 0, 1, 2), ("q", 0, 0, 0, 0)]


def random_events(seed):
    """Made-up events of few devices, close together and often at the same second."""
    r = random.Random(seed)
    made = [{"_id": f"{i:03}", "device_id": r.choice(["a", "b", None]), "time_stamp": r.randrange(0, 3 * DAY, 900),
             "collection": r.choice(["checkout_success", "view_product_detail"]), "cart_products": r.choice([None, "[]"]),
             "order_id": r.choice([None, "1", "1.0", "2", "3", "4"]), "store_id": r.choice([None, "s", "t"]),
             "current_url": f"u{i}", "utm_source": r.choice([None, " ", "false", "x", "y"]), "utm_medium": str(i)}
            for i in range(160)]
    return made, made + made[::3]


def order_of(e):
    sold = e["collection"] == "checkout_success" and e["cart_products"] is not None and e["order_id"]
    return e["order_id"].removesuffix(".0") if sold else None


def test_sessions_match_plain_python(spark):
    unique, repeated = random_events(1)
    expected = []
    for device in ("a", "b"):
        visits = []
        for e in sorted((e for e in unique if e["device_id"] == device), key=lambda e: (e["time_stamp"], e["_id"])):
            if not visits or e["time_stamp"] - visits[-1][-1]["time_stamp"] > 1_800:
                visits.append([])
            visits[-1].append(e)
        for n, v in enumerate(visits, 1):
            start, end = v[0]["time_stamp"], v[-1]["time_stamp"]
            expected.append((device, n, start, end, end - start, len(v), sum(e["collection"] == "view_product_detail" for e in v),
                             len({order_of(e) for e in v} - {None}), v[0]["store_id"], v[0]["current_url"]))
    got = behaviour.sessionize_events(events(spark, repeated))
    assert len(expected) > 10
    assert rows(got, "device_id", "session_no", seconds("started_at"), seconds("ended_at"), "duration_seconds",
                "events", "product_views", "orders", "store_id", "entry_url") == sorted(expected, key=repr)


def test_sessions_of_empty_and_missing_values(spark):
    sale = {"collection": "checkout_success", "cart_products": "[]"}
    made = [{"_id": "a", "device_id": "", "time_stamp": -1, "current_url": "u"}, {"_id": "b", "device_id": "", "time_stamp": 1_799, "store_id": "s"},
            {"_id": "c", "device_id": "", "time_stamp": 3_600, "current_url": ""}, {"_id": "d", "time_stamp": 3_600},
            {"_id": "", "device_id": "t", "time_stamp": 5, "store_id": "first"}, {"_id": "f", "device_id": "t", "time_stamp": 5, "order_id": "1", **sale},
            {"_id": "g", "device_id": "n", "store_id": "1"}, {"_id": "h", "device_id": "n", "order_id": "2", "store_id": "2", **sale},
            {"_id": "i", "device_id": "n", "store_id": "3", "time_stamp": 9},
            {"device_id": "x", "time_stamp": 1, "store_id": "unnamed"}, {"_id": "j", "device_id": "x", "time_stamp": 2}]
    assert rows(behaviour.sessionize_events(events(spark, made + made[:6])), "device_id", "session_no", seconds("started_at"),
                "duration_seconds", "events", "orders", "store_id", "entry_url") == [
        ("", 1, -1, 1_800, 2, 0, None, "u"), ("", 2, 3_600, 0, 1, 0, None, ""),
        ("n", 1, None, None, 1, 0, "1", None), ("n", 2, None, None, 1, 1, "2", None), ("n", 3, 9, 0, 1, 0, "3", None),
        ("t", 1, 5, 0, 2, 1, "first", None), ("x", 1, 1, 0, 1, 0, "unnamed", None)]


def columns_shuffled(df):
    """The type of the rows that each shuffle of ``df`` moves."""
    todo, found = [df._jdf.queryExecution().executedPlan().initialPlan()], []
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            found.append(node.schema().simpleString())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_sessions_shuffle_plain_columns_twice(spark):
    found = columns_shuffled(behaviour.sessionize_events(events(spark, random_events(1)[0])))
    assert len(found) == 2 and not any("struct<" in row.removeprefix("struct<") for row in found)


def test_campaigns_match_plain_python(spark):
    when = lambda e: (e["time_stamp"], e["_id"])
    seen = set()
    for seed in range(3):
        unique, repeated = random_events(seed)
        # Few checkouts, so that orders lie days after their campaigns too.
        unique = [e for e in unique if e["collection"] != "checkout_success" or int(e["_id"]) % 7 == 0]
        ids = {e["_id"] for e in unique}
        expected = []
        for order in {order_of(e) for e in unique} - {None}:
            o = min((e for e in unique if order_of(e) == order), key=when)
            touches = [e for e in unique if e["utm_source"] in ("x", "y") and e["device_id"] == o["device_id"] is not None
                       and e["time_stamp"] <= o["time_stamp"]]
            t = max(touches, key=when, default={"utm_source": None, "utm_medium": None, "time_stamp": None})
            seen.add(t["time_stamp"] is not None)
            expected.append((order, o["device_id"], o["store_id"], o["time_stamp"], t["utm_source"], t["utm_medium"], t["time_stamp"]))
        got = behaviour.attribute_orders_to_campaigns(events(spark, [e for e in repeated if e["_id"] in ids]))
        assert rows(got, "order_id", "device_id", "store_id", seconds("ordered_at"), "utm_source", "utm_medium",
                    seconds("touched_at")) == sorted(expected, key=repr)
    assert True in seen


def test_campaign_of_an_earlier_day(spark):
    made = [{"_id": "a", "collection": "x", "time_stamp": 10, "device_id": "d", "utm_source": "mail"},
            {"_id": "b", "collection": "x", "time_stamp": 9 * DAY, "device_id": "d", "utm_source": "late"},
            {"_id": "c", "collection": "checkout_success", "time_stamp": 5 * DAY, "device_id": "d", "order_id": "1", "cart_products": "[]"}]
    assert rows(behaviour.attribute_orders_to_campaigns(events(spark, made)), "order_id", "utm_source") == [("1", "mail")]


def test_abandoned_carts(spark):
    add = lambda i, t, p, **more: {"_id": i, "collection": "add_to_cart_action", "time_stamp": t, "device_id": "d", "product_id": p, **more}
    made = events(spark, [add("a", 5, "p", store_id="1"), add("b", 9, "p", store_id="2"), add("c", 9, "p"), add("c", 9, "p"),
                          add("d", 5, "q"), add("e", 5, ""), add("f", 5, "r")])
    got = behaviour.abandoned_carts(made, lines(spark, [("1", "d", "p", 8), ("1", "d", "q", 5), ("1", "x", "r", 9)]))
    assert rows(got, "product_id", "store_id", "adds", seconds("added_at")) == [("p", None, 3, 9), ("r", None, 1, 5)]


def test_products_bought_together(spark):
    got = behaviour.products_bought_together(lines(spark, [
        (o, "d", p, 1) for o, p in ["a1", "a2", "a2", "b1", "b2", "c1", "d3"]] + [(None, "d", "3", 1), (None, "d", "1", 1)]))
    assert rows(got.withColumn("lift", F.round("lift", 4))) == [("1", "2", 2, 3, 2, 1.3333)]


def test_linked_devices_match_merging_sets(spark):
    r = random.Random(3)
    made = [{"_id": str(i), "collection": "x", "time_stamp": 1, "device_id": f"d{r.randrange(40):02}",
             "email_address": r.choice([None, "", "  ", f" M{r.randrange(60)}@x.example\t"]),
             "user_id_db": r.choice([None, " ", f"u{r.randrange(90)}"])} for i in range(70)]
    groups = [{e["device_id"]} for e in made]
    keys = lambda e: {("m", (e["email_address"] or "").strip().lower()), ("u", (e["user_id_db"] or "").strip())} - {("m", ""), ("u", "")}
    groups += [{a["device_id"], b["device_id"]} for a, b in combinations(made, 2) if keys(a) & keys(b)]
    merged = []
    for g in groups:
        merged = [m for m in merged if not m & g] + [set.union(g, *[m for m in merged if m & g])]
    expected = [(d, min(m), len(m)) for m in merged for d in m]
    assert rows(behaviour.link_customer_devices(events(spark, made))) == sorted(expected, key=repr)
