"""Who visits the shop: crawlers told from people, returning customers, the effect of
recommendations, and the metals and stones that customers try and buy.

Every job first shrinks events to one row per device and second, week, store or option value,
so the crawler that makes a tenth of all events is merged before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.operators.behaviour import SELECT
from shopflow.operators.checkout import CHECKOUT

HOUR = 3_600
BLOCK_HOURS = 6
MAX_PER_HOUR = 300
BOT_AGENT = r"(?i)bot/|crawler|spider"
# The most telling contact with recommendations comes first.
CONTACTS = {
    "clicked": r"^(product_detail_recommendation_clicked|product_view_all_recommend_clicked)\z",
    "noticed": r"^view_all_recommend\z|_recommendation_noticed\z",
    "visible": r"_recommendation_visible\z",
}


def _is_order() -> Column:
    return (F.col("collection") == CHECKOUT) & F.col("cart_products").isNotNull()


def find_automated_devices(events: DataFrame, max_per_hour: int = MAX_PER_HOUR) -> DataFrame:
    """Each device with its number of events, the most within 3600 seconds in a row, and whether
    it is automated: by its user agent, or by more than ``max_per_hour`` events in such a stretch.

    A stretch belongs to the block of hours it begins in, and may end in the first hour of the next.
    So only a block's first hour is counted in two blocks, and no task orders more than seven hours of a device.
    """
    seconds = (events.where("device_id is not null").groupBy("device_id", F.col("time_stamp").alias("at"))
               .agg(F.countDistinct("_id").alias("n"),
                    F.max(F.coalesce(F.col("user_agent").rlike(BOT_AGENT), F.lit(False))).alias("bot")))
    hour = F.floor(F.col("at") / HOUR)
    own, before = (F.floor(h / BLOCK_HOURS) for h in (hour, hour - 1))
    stretch = Window.partitionBy("device_id", "block").orderBy("at").rangeBetween(0, HOUR - 1)
    starts = (seconds.select("*", F.explode(F.array_distinct(F.array(own, before))).alias("block"))
              .withColumn("within", F.sum("n").over(stretch)).where(F.col("block") == own))
    return (starts.groupBy("device_id").agg(F.sum("n").alias("events"), F.max("within").alias("peak_events"),
                                            F.max("bot").alias("declares_bot"))
            .withColumn("is_automated", F.col("declares_bot") | (F.col("peak_events") > max_per_hour)))


def without_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """The rows of ``events`` of all other devices, and those without a device."""
    return events.join(devices.select("device_id"), "device_id", "left_anti").select(events.columns)


def customer_retention_weekly(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Per week of first visit and week after it: customers who came back, and who bought.

    ``customers`` gives each device its customer. Weeks begin on Sunday.
    """
    day = utc_date_of_epoch(F.col("time_stamp"))
    weeks = (events.where("device_id is not null")
             .groupBy("device_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week"))
             .agg(F.max(_is_order()).alias("bought"))
             .join(customers.select("device_id", "customer_id"), "device_id")
             .groupBy("customer_id", "week").agg(F.max("bought").alias("bought"))
             .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id"))))
    later = F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_later")
    active = weeks.groupBy("cohort_week", later).agg(F.count("*").alias("active_customers"), F.count_if("bought").alias("buyers"))
    # All customers of a cohort are active in its first week.
    customers_of = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", customers_of.alias("customers"), "active_customers", "buyers",
                         (F.col("active_customers") / customers_of).alias("retention_rate"))


def recommendation_effect(events: DataFrame) -> DataFrame:
    """Per store and closest contact with recommendations before the first order: visitors and buyers."""
    first = {name: F.min(F.when(F.col("collection").rlike(pattern), F.col("time_stamp"))).alias(name)
             for name, pattern in CONTACTS.items()}
    visitors = (events.where("device_id is not null").groupBy("store_id", "device_id")
                .agg(*first.values(), F.min(F.when(_is_order(), F.col("time_stamp"))).alias("ordered")))
    before = [F.when(F.col(name) < F.coalesce("ordered", F.col(name) + 1), name) for name in CONTACTS]
    return (visitors.groupBy("store_id", F.coalesce(*before, F.lit("none")).alias("contact"))
            .agg(F.count("*").alias("visitors"), F.count("ordered").alias("buyers"))
            .withColumn("order_rate", F.col("buyers") / F.col("visitors")))


def option_demand(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per metal and stone: devices that tried it on product pages, that bought it, and both.

    ``lines`` are staged checkout lines. Each device is counted once per value.
    """
    option = F.explode(J.parse_array(F.col("option"))).alias("o")
    tried = (events.where(F.col("collection").isin(*SELECT)).select("device_id", option)
             .select("device_id", J.member_text(F.col("o"), "option_label").alias("option_label"),
                     J.member_text(F.col("o"), "value_label").alias("value"),
                     F.lit(True).alias("tried"), F.lit(0).cast("long").alias("quantity"))
             .where(F.col("option_label").isin("alloy", "diamond")))
    values = F.inline(F.array(*[F.struct(F.lit(label).alias("option_label"), F.col(column).alias("value"))
                                for label, column in (("alloy", "alloy_name"), ("diamond", "stone_name"))]))
    bought = (lines.select("device_id", F.coalesce("order_qty", F.lit(0)).cast("long").alias("quantity"), values)
              .withColumn("tried", F.lit(False)))
    devices = (tried.unionByName(bought).where("value is not null").groupBy("option_label", "value", "device_id")
               .agg(F.max("tried").alias("tried"), F.max(~F.col("tried")).alias("bought"), F.sum("quantity").alias("quantity")))
    known = F.col("device_id").isNotNull()
    return (devices.groupBy("option_label", "value")
            .agg(F.count_if(known & F.col("tried")).alias("tried_devices"),
                 F.count_if(known & F.col("bought")).alias("bought_devices"),
                 F.count_if(known & F.col("tried") & F.col("bought")).alias("tried_and_bought_devices"),
                 F.sum("quantity").alias("quantity_sold")))
