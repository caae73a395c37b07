"""What devices do in the shop: visits, funnels, carts left behind, campaigns, baskets.

One crawler device can make a tenth of all events, so nothing here orders a device's whole
history in one task. Events are ordered within a device's hour or day, and only one summary
per hour or day is ordered over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.functions.text import blank_to_null, ustrip
from shopflow.operators.checkout import CHECKOUT, clean_order_id, filter_checkouts
from shopflow.operators.components import connected_components
from shopflow.session import checkpoint_root

SESSION_GAP = 1_800
VIEW = "view_product_detail"
SELECT = ("select_product_option", "select_product_option_quality")
ADD = "add_to_cart_action"


def order_id_of_checkout() -> Column:
    """The cleaned order id of a checkout event that carries a cart; null for any other event."""
    return F.when((F.col("collection") == CHECKOUT) & F.col("cart_products").isNotNull(),
                  clean_order_id(F.col("order_id")))


def _product() -> Column:
    """The event's product, or the viewed one where that is null or empty; null if both are."""
    return F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in ("product_id", "viewing_product_id")])


def store_conversion_daily(events: DataFrame) -> DataFrame:
    """Visiting devices, orders and orders per visitor of each store and UTC day."""
    return (events.groupBy(utc_date_of_epoch(F.col("time_stamp")).alias("event_date"), "store_id")
            .agg(F.countDistinct("device_id").alias("visitors"), F.countDistinct(order_id_of_checkout()).alias("orders"))
            .withColumn("conversion_rate", F.when(F.col("visitors") > 0, F.col("orders") / F.col("visitors"))))


def product_event_funnel(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per UTC day and product: devices that viewed it, chose options, added it and bought it.

    The stages are counted independently of each other.
    """
    stage = (F.when(F.col("collection") == VIEW, "viewed").when(F.col("collection").isin(*SELECT), "selected")
             .when(F.col("collection") == ADD, "added"))
    steps = (events.select(utc_date_of_epoch(F.col("time_stamp")).alias("event_date"), _product().alias("product_id"),
                           "device_id", stage.alias("stage")).where("stage is not null")
             .unionByName(lines.select(F.col("order_date").alias("event_date"), "product_id", "device_id",
                                       F.lit("bought").alias("stage"))))
    stages = ("viewed", "selected", "added", "bought")
    # Each device counts once per stage; events without a device still make a row.
    devices = (steps.where("product_id <> ''").groupBy("event_date", "product_id", "device_id")
               .agg(*[F.max((F.col("stage") == s) & F.col("device_id").isNotNull()).alias(s) for s in stages]))
    return devices.groupBy("event_date", "product_id").agg(*[F.count_if(s).alias(f"{s}_devices") for s in stages])


def sessionize_events(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per visit: a device's events with at most ``gap`` seconds from each to the next.

    Events are first joined to pieces of visits within each hour; pieces that lie close
    enough together are then joined over the hours. Repeated rows of an event count once.
    """
    # Windows go by plain columns: a field of a struct that they order by would be shuffled
    # a second time, beside the struct.
    hour = Window.partitionBy("device_id", "hour").orderBy("at", "id")
    marked = (events.where("device_id is not null")
              .select("device_id", F.floor(F.col("time_stamp") / 3600).alias("hour"), F.col("time_stamp").alias("at"),
                      F.col("_id").alias("id"), "store_id", F.col("current_url").alias("entry_url"),
                      (F.col("collection") == VIEW).alias("view"), order_id_of_checkout().alias("order_id"))
              .withColumns({"position": F.row_number().over(hour), "previous_at": F.lag("at").over(hour),
                            "previous_id": F.lag("id").over(hour)})
              .where("position = 1 or previous_id <> id")
              .withColumn("piece", F.count_if(F.col("at") - F.col("previous_at") > gap).over(
                  hour.rowsBetween(Window.unboundedPreceding, 0))))
    first = F.min(F.struct("at", "id", "store_id", "entry_url")).alias("first")
    # A piece has one row per order, so that orders can be told apart up to the end.
    pieces = (marked.groupBy("device_id", "hour", "piece", "order_id")
              .agg(first, F.max("at").alias("last"), F.count("*").alias("events"), F.count_if("view").alias("views"))
              .select("device_id", "first.*", "last", "events", "views", "order_id"))
    history = Window.partitionBy("device_id").orderBy("at", "id")
    reached = F.max("last").over(history.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("starts", F.coalesce(F.col("at") - reached > gap, F.lit(True)))
            .withColumn("session_no", F.count_if("starts").over(history.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("device_id", "session_no")
            .agg(first, F.max("last").alias("last"), F.sum("events").alias("events"),
                 F.sum("views").alias("product_views"), F.countDistinct("order_id").alias("orders"))
            .select("device_id", "session_no", F.timestamp_seconds("first.at").alias("started_at"),
                    F.timestamp_seconds("last").alias("ended_at"),
                    (F.col("last") - F.col("first.at")).alias("duration_seconds"),
                    "events", "product_views", "orders", "first.store_id", "first.entry_url"))


def abandoned_carts(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Products that a device put into the cart and did not buy at that time or later.

    ``lines`` are staged checkout lines, those without options included.
    """
    latest = F.max(F.struct("time_stamp", "_id", "store_id"))
    added = (events.where(F.col("collection") == ADD).withColumn("product_id", _product())
             .where("product_id is not null and device_id is not null")
             .groupBy("device_id", "product_id").agg(F.countDistinct("_id").alias("adds"), latest.alias("latest")))
    bought = lines.groupBy("device_id", "product_id").agg(F.max("event_timestamp").alias("bought_at"))
    return (added.withColumn("added_at", F.timestamp_seconds("latest.time_stamp"))
            .join(bought, ["device_id", "product_id"], "left")
            .where("bought_at is null or bought_at < added_at")
            .select("device_id", "product_id", "latest.store_id", "adds", "added_at"))


def attribute_orders_to_campaigns(events: DataFrame) -> DataFrame:
    """Each order with the campaign that last brought its device to the shop, however long ago.

    The latest campaign visit is looked for within the day of the order, then in one summary
    per earlier day.
    """
    first = F.min(F.struct("time_stamp", "_id", "device_id", "store_id"))
    day = F.floor(F.col("at") / 86_400).alias("day")
    orders = (filter_checkouts(events).withColumn("order_id", clean_order_id(F.col("order_id")))
              .where("order_id is not null").groupBy("order_id").agg(first.alias("o"))
              .select("order_id", "o.device_id", "o.store_id", F.col("o.time_stamp").alias("at")).select("*", day))
    touch = F.struct(F.col("time_stamp").alias("at"), F.col("_id").alias("id"), "utm_source", "utm_medium")
    touches = (events.where(blank_to_null(F.col("utm_source")).isNotNull() & (F.col("utm_source") != "false")
                            & F.col("device_id").isNotNull())
               .select("device_id", F.col("time_stamp").alias("at"), touch.alias("touch")).select("*", day))
    both = orders.where("device_id is not null").unionByName(touches, allowMissingColumns=True)
    # A visit in the second of the order precedes it: frames by value take in equal times.
    so_far = (Window.partitionBy("device_id", "day").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    today = both.withColumn("today", F.max("touch").over(so_far)).where("order_id is not null")
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (both.groupBy("device_id", "day").agg(F.max("touch").alias("touch"))
              .select("device_id", "day", F.max("touch").over(earlier).alias("before")))
    found = (today.join(before, ["device_id", "day"])
             .select("order_id", "device_id", "store_id", "at", F.coalesce("today", "before").alias("touch"))
             .unionByName(orders.where("device_id is null").drop("day"), allowMissingColumns=True))
    return found.select("order_id", "device_id", "store_id", F.timestamp_seconds("at").alias("ordered_at"),
                        "touch.utm_source", "touch.utm_medium", F.timestamp_seconds("touch.at").alias("touched_at"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift: how many times more often than by chance."""
    checkpoint_root(lines.sparkSession)
    baskets = lines.where("order_id is not null").select("order_id", "product_id").distinct().checkpoint()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (baskets.withColumnRenamed("product_id", f"product_{x}") for x in "ab")
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for x in "ab":
        pairs = pairs.join(held.withColumnsRenamed({"product_id": f"product_{x}", "orders": f"orders_{x}"}), f"product_{x}")
    total = baskets.agg(F.countDistinct("order_id")).scalar()
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def link_customer_devices(events: DataFrame) -> DataFrame:
    """Each device with its customer: devices that share an e-mail address or a shop account,
    directly or through others. The customer goes by the smallest of its device ids."""
    email = F.struct(F.lit("email").alias("kind"), F.lower(ustrip(F.col("email_address"))).alias("value"))
    account = F.struct(F.lit("account").alias("kind"), F.col("user_id_db").alias("value"))
    known = events.where("device_id is not null")
    used = (known.select("device_id", F.inline(F.array(email, account)))
            .where(blank_to_null(F.col("value")).isNotNull()).distinct())
    # Tying every device to the smallest one that shares a value links them all.
    smallest = used.groupBy("kind", "value").agg(F.min("device_id").alias("smallest"))
    found = connected_components(used.join(smallest, ["kind", "value"]), "device_id", "smallest")
    sizes = found.groupBy("component").agg(F.count("*").alias("n"))
    customers = found.join(sizes, "component").withColumnRenamed("node", "device_id")
    return (known.select("device_id").distinct().join(customers, "device_id", "left")
            .select("device_id", F.coalesce("component", "device_id").alias("customer_id"),
                    F.coalesce("n", F.lit(1)).alias("device_count")))
