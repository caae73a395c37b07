"""Upkeep of the raw event table: compaction by day, erasure of customers, a copy without crawlers.

Each job writes a new version of a table under ``root``, checks it, and only then lets readers
see it (:mod:`shopflow.sources.published`).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.functions.text import blank_to_null
from shopflow.operators import visitors
from shopflow.operators.behaviour import link_customer_devices
from shopflow.session import checkpoint_root, new_work_dir, scratch_folder
from shopflow.sources import tables
from shopflow.sources.published import new_version, publish, read_published, superseded
from shopflow.sources.schemas import RAW_EVENTS
from shopflow.sources.writers import write_parquet

log = logging.getLogger(__name__)

EVENTS_BY_DAY = T.StructType([*RAW_EVENTS.fields, T.StructField("event_date", T.DateType())])
PERSONAL = ("ip", "email_address", "device_id", "user_id_db")
ROWS_PER_FILE = 2_000_000


def compact_events(events: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``events`` by UTC day, each ``_id`` once, and return the table read back.

    The log of ``root`` gets a row per day: rows_read, copies_removed, rows_written. If a day
    does not hold as many rows as it has distinct events, the job fails and the table stays as it was.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    dated = events.select(*RAW_EVENTS.names, utc_date_of_epoch(F.col("time_stamp")).alias("event_date"))
    days = (dated.groupBy("event_date").agg(F.count("*").alias("rows_read"), F.countDistinct("_id").alias("events"))
            .checkpoint())
    # A day is cut by event id into as many files as its size asks for. Copies meet in the same
    # cut, so the shuffle that makes the files also serves to drop them.
    cuts = F.broadcast(days.select("event_date", F.ceil(F.col("events") / rows_per_file).alias("cuts")))  # a row per day
    version = new_version(root)
    (dated.join(cuts, "event_date").withColumn("cut", F.pmod(F.xxhash64("_id"), "cuts"))
     .repartition("event_date", "cut").dropDuplicates(["event_date", "cut", "_id"])
     .select(EVENTS_BY_DAY.names).write.partitionBy("event_date").parquet(version))
    stored = spark.read.schema(EVENTS_BY_DAY).parquet(version) if days.count() else spark.createDataFrame([], EVENTS_BY_DAY)
    written = stored.groupBy("event_date").agg(F.count("*").alias("rows_written"))
    report = (days.join(written, "event_date", "left").fillna(0, ["rows_written"]).checkpoint())
    wrong = report.where("rows_written <> events").count()
    if wrong:
        raise RuntimeError(f"{wrong} days of {version} do not hold each event once; the table stays as it was")
    publish(report.select("event_date", "rows_read", (F.col("rows_read") - F.col("rows_written")).alias("copies_removed"),
                          "rows_written"), root, version)
    return stored


def _identities(*kinds: tuple[str, Column]) -> Column:
    """One row per value by which a customer is known: (kind, value)."""
    return F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in kinds]))


def erase_customers(events: DataFrame, emails: DataFrame, root: str) -> DataFrame:
    """Write ``events`` without the personal data of the customers behind ``emails``; return the table.

    ``emails`` has one column, the addresses that ask for erasure, compared without surrounding
    white space and in lower case. Erased are the events of all devices of these customers, and
    events without a device that carry a requested address, or an address or account that an
    erased device carried. They keep everything but ip, e-mail, device and account.

    The log of ``root`` gets the numbers of customers, devices and events erased. Versions that
    were replaced still hold the data: the log warns of them, and their owner must remove them
    (``superseded``), as well as checkpoints, which hold device ids.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    address, account = F.lower(blank_to_null(F.col("email_address"))), F.col("user_id_db")
    asked = (emails.toDF("value").select(F.lit("email").alias("kind"), F.lower(blank_to_null(F.col("value"))).alias("value"))
             .where("value is not null").distinct())
    owners = link_customer_devices(events).select("device_id", "customer_id").checkpoint()
    asking = (events.where("device_id is not null").select("device_id", address.alias("value"))
              .join(asked, "value", "left_semi").select("device_id").distinct())
    customers = owners.join(asking, "device_id", "left_semi").select("customer_id").distinct()
    devices = owners.join(customers, "customer_id", "left_semi").checkpoint()
    carried = (events.join(devices, "device_id", "left_semi").select(_identities(("email", address), ("account", account)))
               .where(blank_to_null(F.col("value")).isNotNull()))
    marks = carried.unionByName(asked).unionByName(devices.select(F.lit("device").alias("kind"), F.col("device_id").alias("value")))
    # An event with a device goes by the device alone. The wide rows are joined by event id only,
    # which spreads evenly however many events one device has.
    alone = F.col("device_id").isNull()
    erased = (events.select("_id", _identities(("device", F.col("device_id")), ("email", F.when(alone, address)),
                                               ("account", F.when(alone, account))))
              .where("value is not null").join(marks.distinct(), ["kind", "value"], "left_semi")
              .select("_id").distinct().withColumn("erased", F.lit(True)).checkpoint())
    version = new_version(root)
    marked = events.select(RAW_EVENTS.names).join(erased, "_id", "left")
    (marked.withColumns({c: F.when(F.col("erased").isNull(), F.col(c)) for c in PERSONAL})
     .select(RAW_EVENTS.names).write.parquet(version))
    publish(devices.agg(F.countDistinct("customer_id").alias("customers"), F.count("*").alias("devices"))
            .withColumn("events", F.lit(erased.count())), root, version)
    old = superseded(spark, root)
    if old:
        log.warning("these versions still hold erased data and must be removed: %s", ", ".join(old))
    return read_published(spark, root, RAW_EVENTS)


def compact_raw_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return compact_events(tables.raw_events(spark, tables_dir), root or new_work_dir(spark, "events-by-day"))


def find_automated_devices(spark: SparkSession, tables_dir: str, max_per_hour: int = visitors.MAX_PER_HOUR,
                           root: str | None = None) -> DataFrame:
    """Judge every device, and publish the events of the others under ``root`` for traffic reports."""
    events, root = tables.raw_events(spark, tables_dir), root or new_work_dir(spark, "visitor-events")
    checkpoint_root(spark)
    devices = visitors.find_automated_devices(events, max_per_hour).checkpoint()
    version = new_version(root)
    with scratch_folder(spark, new_work_dir(spark, "automated-devices")) as folder:
        # Of a stored table Spark knows the size before it plans the join, so it shuffles the
        # wide events only if the automated devices are too many to be sent to every task.
        write_parquet(devices.where("is_automated").select("device_id"), f"{folder}/ids")
        automated = spark.read.schema("device_id string").parquet(f"{folder}/ids")
        visitors.without_devices(events, automated).write.parquet(version)
    publish(devices.agg(F.count("*").alias("devices"), F.count_if("is_automated").alias("automated")), root, version)
    return devices
