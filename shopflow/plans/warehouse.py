"""The warehouse build: staging, dimensions, the sales fact and the marts.

``Warehouse`` wires the operators over three raw tables and memoises each model,
so a job that needs several models computes shared inputs once. The staged
checkout lines feed three models; they are checkpointed to the shared folder the
first time they are used, instead of re-parsing every cart per consumer.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import checkout, dimensions, facts, marts, quality, staging
from shopflow.session import checkpoint_root
from shopflow.sources import tables

STAGING = ["stg_checkout_lines", "stg_ip_location", "stg_products"]
CORE = ["dim_customer", "dim_product", "dim_location", "dim_store", "dim_date", "fact_sales_order_detail"]
MARTS = ["mart_revenue_summary", "mart_geographic_distribution", "mart_product_performance", "mart_time_trends"]
# The fact's foreign keys and the models they point to.
PARENTS = {"customer_key": "dim_customer", "product_key": "dim_product", "location_key": "dim_location",
           "store_key": "dim_store", "date_key": "dim_date"}
log = logging.getLogger(__name__)

LAYERS = {**{m: "staging" for m in STAGING}, **{m: "core" for m in CORE}, **{m: "mart" for m in MARTS}}


class Warehouse:
    """Lazily built models over ``events``, ``ip_location`` and ``payloads``."""

    def __init__(self, spark: SparkSession, events: DataFrame, ip_location: DataFrame, payloads: DataFrame,
                 brand: str = "shop", calendar_start: str = dimensions.CALENDAR_START,
                 calendar_days: int = dimensions.CALENDAR_DAYS, materialize: bool = True):
        self.spark = spark
        self.events = events
        self.ip_location = ip_location
        self.payloads = payloads
        self.brand = brand
        self.calendar_start = calendar_start
        self.calendar_days = calendar_days
        self.materialize = materialize

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **options) -> "Warehouse":
        return cls(spark, tables.raw_events(spark, tables_dir), tables.ip_location(spark, tables_dir),
                   tables.product_payloads(spark, tables_dir), **options)

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    # staging
    @cached_property
    def stg_checkout_lines(self) -> DataFrame:
        return self._keep(checkout.stg_checkout_lines(self.events))

    @cached_property
    def stg_ip_location(self) -> DataFrame:
        return staging.stg_ip_location(self.ip_location)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.payloads)

    # core
    @cached_property
    def customers_keyed(self) -> DataFrame:
        return dimensions.customers_keyed(self.stg_checkout_lines, self.stg_ip_location)

    @cached_property
    def dim_customer(self) -> DataFrame:
        k = self.customers_keyed
        return k.select("customer_key", "device_id",
                        *dimensions.mask_columns(F.col("ip"), F.col("email_address")), *dimensions.PLACE)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stg_products)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.stg_ip_location)

    @cached_property
    def stores_keyed(self) -> DataFrame:
        return dimensions.stores_keyed(self.stg_checkout_lines, self.brand)

    @cached_property
    def dim_store(self) -> DataFrame:
        return self.stores_keyed.drop("current_url")

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.calendar_start, self.calendar_days)

    @cached_property
    def fact_sales_order_detail(self) -> DataFrame:
        return facts.fact_sales_order_detail(
            self.stg_checkout_lines, self.stg_ip_location, self.dim_customer, self.dim_product,
            self.dim_location, self.dim_store, self.dim_date)

    @cached_property
    def parents(self) -> dict[str, DataFrame]:
        """The dimension rows that the fact joins, by natural key. They need no surrogate
        keys: the marts only count them and read their attributes."""
        return {"device_id": dimensions.customer_rows(self.stg_checkout_lines, self.stg_ip_location),
                "product_id": staging.standardize_products(self.stg_products),
                "ip": facts.ip_places(self.stg_ip_location, dimensions.location_rows(self.stg_ip_location)),
                "store_id": dimensions.store_rows(self.stg_checkout_lines, self.brand)}

    @cached_property
    def fact_nulls(self) -> DataFrame:
        """Columns that are null exactly where the fact's are, per staged line with its number
        of fact rows. An unknown product has key -1, so that column is never null."""
        return facts.count_copies(self.stg_checkout_lines, self.parents).select(
            "event_id", "order_id", F.col("device_id_rows").alias("customer_key"),
            F.lit(-1).alias("product_key"), "copies")

    @cached_property
    def fact_one_row_per_key(self) -> DataFrame:
        return facts.fact_one_row_per_key(
            self.stg_checkout_lines, self.stg_ip_location, self.customers_keyed, self.dim_product,
            self.dim_location, self.stores_keyed, self.dim_date)

    # marts
    @cached_property
    def mart_revenue_summary(self) -> DataFrame:
        return marts.mart_revenue_summary(self.stg_checkout_lines, self.parents, self.dim_date)

    @cached_property
    def mart_geographic_distribution(self) -> DataFrame:
        return marts.mart_geographic_distribution(self.stg_checkout_lines, self.parents)

    @cached_property
    def mart_geographic_by_currency(self) -> DataFrame:
        return marts.mart_geographic_distribution(self.stg_checkout_lines, self.parents, by_currency=True)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return marts.mart_product_performance(self.stg_checkout_lines, self.parents, self.dim_date)

    @cached_property
    def mart_product_performance_by_currency(self) -> DataFrame:
        return marts.mart_product_performance(self.stg_checkout_lines, self.parents, self.dim_date, by_currency=True)

    @cached_property
    def mart_time_trends(self) -> DataFrame:
        return marts.mart_time_trends(self.stg_checkout_lines, self.parents, self.dim_date)

    @cached_property
    def daily_sales_by_currency(self) -> DataFrame:
        return marts.daily_sales_by_currency(self.stg_checkout_lines, self.dim_date)

    # checks
    @cached_property
    def data_tests(self) -> DataFrame:
        models = {m: getattr(self, m) for m in STAGING + CORE if m != "fact_sales_order_detail"}
        return quality.data_tests(models | {"fact_sales_order_detail": self.fact_nulls})

    @cached_property
    def check_relationships(self) -> DataFrame:
        # Only the keys are kept of the fact.
        keys = self._keep(self.fact_sales_order_detail.select(*PARENTS))
        return quality.check_relationships(keys, {k: (m, getattr(self, m)) for k, m in PARENTS.items()})

    @cached_property
    def fact_fanout_report(self) -> DataFrame:
        return marts.fact_fanout_report(self.stg_checkout_lines, self.parents)

    @cached_property
    def dimension_key_variants(self) -> DataFrame:
        parts = [quality.key_variants(self.dim_customer, "customer", "device_id"),
                 quality.key_variants(self.dim_store, "store", "store_id"),
                 quality.key_variants(self.stg_ip_location, "ip_place", "ip"),
                 quality.key_variants(self.dim_product, "product", "product_id")]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def model_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{LAYERS[name]}/{name}"


def write_model(df: DataFrame, path: str) -> DataFrame:
    """Replace a model's table in full and return it as stored.

    Each build writes a folder of its own, and :func:`read_model` reads the newest, so a
    build that fails leaves the table as it was. Older folders stay for those who still
    read them, until the table's owner removes them.
    """
    version = f"{path}/v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """The model's table as last written."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    return spark.read.parquet(files.agg(F.max("path")).first()[0].rsplit("/", 1)[0])


def build_warehouse(wh: Warehouse, output_dir: str) -> DataFrame:
    """Build every model in dependency order. Staging models are registered as
    temporary views (``stg_*``); dimensions, the fact and marts are written as
    Parquet tables under ``<output_dir>/<layer>/<model>``, replaced in full.
    Returns (model, layer, row_count), counted from what was stored, and appends
    the same report with its build time to ``<output_dir>/_build_report``."""
    spark = wh.spark
    counts = []
    for name in STAGING:
        df = getattr(wh, name)
        df.createOrReplaceTempView(name)
        counts.append((name, "staging", df.count()))
    for name in CORE + MARTS:
        counts.append((name, LAYERS[name], write_model(getattr(wh, name), model_path(output_dir, name)).count()))
    report = spark.createDataFrame(counts, "model string, layer string, row_count bigint")
    built_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report.withColumn("built_at", F.lit(built_at)).write.mode("append").parquet(
        f"{output_dir.rstrip('/')}/_build_report")
    log.info("warehouse built: %s", ", ".join(f"{m}={n}" for m, _, n in counts))
    return report
