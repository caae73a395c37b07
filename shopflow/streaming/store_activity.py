"""Live figures of every store per hour, from events in any order and however late.

A micro-batch stores the few fields it needs of its events by day, then counts anew the days it
touched, each event once. Its log entry, written last, makes these figures the current ones of
those days. Folders are named by batch and overwritten on replay, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.operators.behaviour import ADD, VIEW, order_id_of_checkout
from shopflow.session import new_work_dir, table_exists
from shopflow.sources.schemas import RAW_EVENTS
from shopflow.sources.tables import table_path
from shopflow.streaming.landing_stream import run_stream

EVENT = "event_date date, hour bigint, store_id string, _id string, collection string, order_id string, batch_id bigint"
FIGURES = ("event_date date, hour_start timestamp, store_id string, events bigint, product_views bigint, "
           "cart_additions bigint, orders bigint, batch_id bigint")


class StoreActivity:
    """foreachBatch handler that keeps the figures under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = (batch.select(utc_date_of_epoch(F.col("time_stamp")).alias("event_date"),
                             F.floor(F.col("time_stamp") / 3600).alias("hour"), "store_id", "_id",
                             F.when(F.col("collection").isin(VIEW, ADD), F.col("collection")).alias("collection"),
                             order_id_of_checkout().alias("order_id")).distinct())
        self._write(kept.repartition("event_date", F.col("hour")), "events", batch_id, "event_date")
        mine = f"{self.root}/events/batch_id={batch_id}"
        if not table_exists(spark, mine):
            return  # a batch without rows
        # Partitions are chosen by day before the job starts: one value per day of the batch.
        days = [r["event_date"] for r in spark.read.parquet(mine).select("event_date").distinct().collect()]
        known = (spark.read.schema(EVENT).parquet(f"{self.root}/events")
                 .where(F.col("event_date").isin(days) & (F.col("batch_id") <= batch_id)))
        once = known.groupBy("event_date", "hour", "store_id", "_id").agg(
            F.first("collection").alias("collection"), F.first("order_id").alias("order_id"))
        figures = once.groupBy("event_date", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "store_id").agg(
            F.count("*").alias("events"), F.count_if(F.col("collection") == VIEW).alias("product_views"),
            F.count_if(F.col("collection") == ADD).alias("cart_additions"), F.countDistinct("order_id").alias("orders"))
        self._write(figures, "figures", batch_id, "event_date")
        self._write(spark.createDataFrame([(d,) for d in days], "event_date date").coalesce(1), "log", batch_id)

    def _write(self, rows: DataFrame, name: str, batch_id: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch_id={batch_id}")


def current_activity(spark: SparkSession, root: str) -> DataFrame:
    """The figures as of the last complete batch; may be read while the stream runs."""
    root = root.rstrip("/")
    columns = ["hour_start", "store_id", "events", "product_views", "cart_additions", "orders"]
    if not table_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], FIGURES).select(columns)
    latest = (spark.read.schema("event_date date, batch_id bigint").parquet(f"{root}/log")
              .groupBy("event_date").agg(F.max("batch_id").alias("batch_id")))
    return spark.read.schema(FIGURES).parquet(f"{root}/figures").join(latest, ["event_date", "batch_id"]).select(columns)


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1_000) -> DataFrame:
    """Raw events as files of ``folder`` arrive."""
    return spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def stream_store_activity(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Count what has arrived in the raw event table since the last run, and return all current figures."""
    root = root or new_work_dir(spark, "store-activity")
    # A pattern, because the table may be a single file, which a stream cannot take as its folder.
    run_stream(event_stream(spark, table_path(tables_dir, "raw_events") + "*"), StoreActivity(root), f"{root}/_checkpoint")
    return current_activity(spark, root)
