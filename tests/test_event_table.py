"""Compaction, erasure and live figures of the event table, on made-up events and people."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.plans import event_table
from shopflow.sources.published import new_version, published_log, read_published, superseded
from shopflow.sources.schemas import RAW_EVENTS
from tests.helpers import events, rows

DAY = 86_400


def made_up(seed, n=120):
    r = random.Random(seed)
    return [{"_id": f"{i:04}", "time_stamp": r.choice([-400 * DAY, 0, 5]) + r.randrange(3 * DAY), "ip": f"10.0.0.{i % 7}",
             "device_id": r.choice([None, *map(str, range(30))]), "user_id_db": r.choice([None, None, None, "", " ", str(r.randrange(15))]),
             "email_address": r.choice([None, None, None, "", f" P{r.randrange(15)}@x.test ", f"p{r.randrange(15)}@x.test"]),
             "store_id": r.choice([None, "", "1"]), "option": r.choice([None, "", " é\n"]), "order_id": r.choice([None, "1", "1.0", "2"]),
             "collection": r.choice(["checkout_success", "view_product_detail", "add_to_cart_action"]),
             "cart_products": r.choice([None, "[]"])} for i in range(n)]


def test_compaction_keeps_each_event_once_and_unchanged(spark, scratch_dir):
    unique = made_up(1)
    raw = events(spark, unique + unique[::2])
    got = event_table.compact_events(raw, f"{scratch_dir}/t", rows_per_file=7)
    assert rows(got.select(RAW_EVENTS.names)) == rows(events(spark, unique))
    assert got.where(F.datediff("event_date", F.lit("1970-01-01")) != F.floor(F.col("time_stamp") / DAY)).count() == 0
    report = published_log(spark, f"{scratch_dir}/t").agg(F.sum("rows_read"), F.sum("copies_removed"), F.sum("rows_written")).first()
    assert tuple(report) == (180, 60, 120)
    again = event_table.compact_events(got, f"{scratch_dir}/t")
    assert rows(again) == rows(got)
    assert rows(read_published(spark, f"{scratch_dir}/t", event_table.EVENTS_BY_DAY)) == rows(got)
    assert len(superseded(spark, f"{scratch_dir}/t")) == 1


def test_one_day_is_read_without_the_others(spark, scratch_dir):
    got = event_table.compact_events(events(spark, made_up(2)), f"{scratch_dir}/t")
    day = got.where("event_date = date'1970-01-02'")
    assert 0 < len({f for f, in rows(day, "_metadata.file_path")}) < len(got.inputFiles())
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().toString()


def test_an_unpublished_version_is_not_read(spark, scratch_dir):
    events(spark, made_up(3)).write.parquet(new_version(scratch_dir))
    assert read_published(spark, scratch_dir, RAW_EVENTS).count() == 0


def erased_by_hand(made, asked):
    """Ids of the events to erase, by following shared addresses and accounts."""
    def marks(e):
        address, account = (e["email_address"] or "").strip().lower(), e["user_id_db"] or ""
        return {("e", address)} - {("e", "")} | ({("a", account)} if account.strip() else set())

    of_device = defaultdict(set)
    for e in made:
        if e["device_id"]:
            of_device[e["device_id"]] |= marks(e)
    devices, known = set(), {("e", a) for a in asked}
    reached = set(known)
    while more := {d for d, m in of_device.items() if m & reached} - devices:
        devices |= more
        reached |= set().union(*(of_device[d] for d in more))
    return {e["_id"] for e in made if (e["device_id"] in devices if e["device_id"] else marks(e) & reached)}


@pytest.mark.parametrize("seed", [4, 5])
def test_erasure_follows_shared_addresses_and_accounts(spark, scratch_dir, seed):
    made = made_up(seed)
    known = next(e["email_address"] for e in made if e["device_id"] and e["email_address"]).strip().lower()
    asked = spark.createDataFrame([(f"{known.upper()} ",), (None,), (" ",), ("nobody@x.test",)], "email string")
    gone = erased_by_hand(made, {known, "nobody@x.test"})
    assert 0 < len(gone) < len(made)
    expected = [{**e, **dict.fromkeys(event_table.PERSONAL)} if e["_id"] in gone else e for e in made]
    got = event_table.erase_customers(events(spark, made + made[:9]), asked, f"{scratch_dir}/t")
    assert rows(got) == rows(events(spark, expected + expected[:9]))
    assert published_log(spark, f"{scratch_dir}/t").first()["events"] == len(gone)
    assert rows(event_table.erase_customers(got, asked, f"{scratch_dir}/t")) == rows(got)


def figures_by_hand(made):
    cells = defaultdict(lambda: [0, 0, 0, set()])
    for e in made:
        cell = cells[e["time_stamp"] // 3_600 * 3_600, e["store_id"]]
        cell[0] += 1
        cell[1] += e["collection"] == "view_product_detail"
        cell[2] += e["collection"] == "add_to_cart_action"
        if e["collection"] == "checkout_success" and e["cart_products"] and e["order_id"]:
            cell[3].add(e["order_id"].removesuffix(".0"))
    return sorted(((*key, *c[:3], len(c[3])) for key, c in cells.items()), key=repr)


def test_visitor_events_are_shuffled_only_if_many_devices_are_automated(spark, scratch_dir, monkeypatch, request):
    odd = [("b", "x bot/1"), ("b", None), (None, "x bot/1"), ("", "Mozilla")]
    made = [{"_id": f"{i}", "device_id": d, "time_stamp": i, "user_agent": a}
            for i, (d, a) in enumerate(odd + [(f"visitor {i % 4_000}", None) for i in range(6_000)])]
    made += made[:9]
    events(spark, made).write.parquet(f"{scratch_dir}/in/raw_events.parquet")
    plans, without = [], event_table.visitors.without_devices

    def watched(*tables):
        left = without(*tables)
        plans.append(left._jdf.queryExecution().executedPlan().toString())
        return left

    monkeypatch.setattr(event_table.visitors, "without_devices", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")  # one device is below it, thousands are not
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    for limit in (300, 0):
        judged = event_table.find_automated_devices(spark, f"{scratch_dir}/in", limit, f"{scratch_dir}/{limit}")
        assert judged.where("is_automated").count() == (1 if limit else judged.count())
        kept = [e for e in made if e["device_id"] is None or (limit and e["device_id"] != "b")]
        assert rows(read_published(spark, f"{scratch_dir}/{limit}", RAW_EVENTS)) == rows(events(spark, kept))
    assert ["Exchange hashpartitioning" in p for p in plans] == [False, True]
