"""Data-quality checks, profiles and event statistics.

Checks return small report DataFrames; each is one or a few aggregations that
combine map-side, so no check gathers a table or a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.calendar import utc_date_of_epoch
from shopflow.functions.lookups import PRODUCT_EVENT_PRIORITY

# The warehouse's declared tests: (model, column) pairs.
NOT_NULL_TESTS = [
    ("stg_checkout_lines", "event_id"), ("stg_checkout_lines", "order_id"),
    ("stg_checkout_lines", "product_id"), ("stg_checkout_lines", "order_qty"),
    ("stg_ip_location", "ip"), ("stg_products", "product_id"),
    ("dim_customer", "customer_key"), ("dim_customer", "device_id"),
    ("dim_product", "product_key"), ("dim_product", "product_id"),
    ("dim_date", "date_key"), ("dim_location", "location_key"), ("dim_store", "store_key"),
    ("fact_sales_order_detail", "event_id"), ("fact_sales_order_detail", "order_id"),
    ("fact_sales_order_detail", "customer_key"), ("fact_sales_order_detail", "product_key"),
]
UNIQUE_TESTS = [
    ("stg_ip_location", "ip"), ("stg_products", "product_id"), ("dim_customer", "customer_key"),
    ("dim_product", "product_key"), ("dim_date", "date_key"), ("dim_location", "location_key"),
    ("dim_store", "store_key"),
]

REPORT_SCHEMA = "model string, column_name string, test string, failures bigint"


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Null counts of ``columns`` in one aggregation, one report row per column. If there is
    a column ``copies``, each row counts that many times."""
    times = F.col("copies") if "copies" in df.columns else F.lit(1)
    counts = df.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), times)), F.lit(0)).alias(c) for c in columns])
    rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("test"), F.col(c).cast("long").alias("failures"))
            for c in columns]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Number of distinct non-null values that occur more than once."""
    dupes = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count_if(F.col("n") > 1).cast("long").alias("failures")))
    return dupes.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                        F.lit("unique").alias("test"), "failures")


def data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the 17 not-null and 7 unique tests over ``models`` (name -> DataFrame)."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[str]] = {}
    for model, column in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        parts.append(check_not_null(models[model], model, columns))
    for model, column in UNIQUE_TESTS:
        parts.append(check_unique(models[model], model, column))
    report = reduce(DataFrame.unionByName, parts)
    return report.select("model", "column_name", "test", "failures", _status(F.col("failures")).alias("status"))


def check_relationships(fact: DataFrame, parents: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per foreign key: fact rows, null keys, unknown (-1) keys and true orphans.
    ``parents`` maps a fact column to (parent name, parent DataFrame keyed by it)."""
    parts = []
    for column, (parent_name, parent) in parents.items():
        hits = parent.select(F.col(column).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        # Rows are counted per key first, so that the join meets each key once.
        keys = fact.groupBy(F.col(column).alias("_k")).agg(F.count("*").alias("_n")).join(hits, "_k", "left")
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
        parts.append(keys.agg(
            total(F.lit(True)).alias("fact_rows"),
            total(F.col("_k").isNull()).alias("null_keys"),
            total(F.col("_k") == -1).alias("unknown_keys"),
            total(F.col("_k").isNotNull() & (F.col("_k") != -1) & F.col("_hit").isNull()).alias("orphans"),
        ).select(F.lit(column).alias("child_column"), F.lit(parent_name).alias("parent"),
                 *[F.col(c).cast("long").alias(c) for c in ("fact_rows", "null_keys", "unknown_keys", "orphans")]))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", _status(F.col("orphans")))


DEFAULT_EXPECTATIONS = [
    ("total_events", "about", 41000000.0),
    ("unique_ips", "about", 3200000.0),
    ("unique_products", "above", 7000.0),
    ("name_coverage", "above", 90.0),
    ("ip_errors", "equal", 0.0),
]


def check_expectations(metrics: DataFrame, rules: list[tuple[str, str, float]] = DEFAULT_EXPECTATIONS,
                       tolerance: float = 0.1) -> DataFrame:
    """Compare metrics (rows of check_name, actual) with (check, kind, target)
    rules: 'about' within a relative tolerance, 'above', 'equal'."""
    spark = metrics.sparkSession
    rule_df = spark.createDataFrame(rules, "check_name string, kind string, target double")
    joined = rule_df.join(metrics.select("check_name", F.col("actual").cast("double")), "check_name", "left")
    actual, target = F.col("actual"), F.col("target")
    ok = (F.when(F.col("kind") == "about", F.abs(actual - target) <= F.lit(tolerance) * target)
          .when(F.col("kind") == "above", actual > target)
          .when(F.col("kind") == "equal", actual == target))
    return joined.select("check_name", "kind", "target", "actual",
                         F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


def key_variants(df: DataFrame, dimension: str, key: str) -> DataFrame:
    """Natural keys with several rows in a dimension: keys, keys with variants,
    and the largest number of rows for one key (0 when there are none)."""
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.count(F.lit(1)).cast("long").alias("keys"),
                   F.count_if(F.col("n") > 1).cast("long").alias("keys_with_variants"),
                   F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_variants")) \
        .select(F.lit(dimension).alias("dimension"), "keys", "keys_with_variants", "max_variants")


def event_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("collection").agg(F.count(F.lit(1)).alias("event_count"))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct devices per UTC day and event type."""
    day = utc_date_of_epoch(F.col("time_stamp")).alias("event_date")
    return events.groupBy(day, "collection").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("device_id").alias("devices"))


# DataSketches HLL with 2^14 buckets: about 0.8% relative error once in HLL mode;
# small groups stay in the sparse coupon modes, which count exactly in practice
# and take memory in proportion to the values seen rather than 16 KiB per group.
SKETCH_LG_K = 14


def distinct_estimate(col: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``col`` (as DOUBLE).

    The sketch skips empty strings, which are real values here, so whether an
    empty string occurs is counted exactly and added."""
    empty = F.coalesce(F.max(F.when(col.cast("string") == F.lit(""), F.lit(1))), F.lit(0))
    return (F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)) + empty).cast("double")


def approx_daily_visitors(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Rows, and sketch estimates of distinct devices and IPs, per UTC day and
    store. Sketches merge map-side, so a hot store or crawler costs nothing extra."""
    day = utc_date_of_epoch(F.col("time_stamp")).alias("event_date")
    return events.groupBy(day, "store_id").agg(
        F.count(F.lit(1)).alias("events"),
        distinct_estimate(F.col("device_id"), lg_k).alias("devices"),
        distinct_estimate(F.col("ip"), lg_k).alias("ips"))


def scan_events(events: DataFrame, types: list[str] | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Chosen columns of events whose type is in ``types`` (exact match)."""
    types = types or PRODUCT_EVENT_PRIORITY
    columns = columns or ["collection", "product_id", "viewing_product_id", "current_url", "referrer_url", "ip"]
    return events.where(F.col("collection").isin(*types)).select(*columns)


def _stack_values(df: DataFrame) -> DataFrame:
    """(column_name, value as text) for every cell."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])).alias("cell")
    return df.select(cells).select("cell.*")


def profile_table(df: DataFrame, table_name: str, date_columns: dict[str, Column] | None = None) -> DataFrame:
    """Per column: rows, exact distinct non-null values, nulls and their share, and
    the date range of ``date_columns`` (column -> expression giving its UTC date).

    Cells are unpivoted to (column, value) and counted per pair first; that
    aggregation combines map-side, so repeated values shrink before the shuffle.
    Long values go by their SHA-256, so carts and payloads are not shuffled whole."""
    date_columns = date_columns or {}
    spark = df.sparkSession
    value = F.when(F.length("value") > 64, F.sha2("value", 256)).otherwise(F.col("value"))
    per_value = _stack_values(df).groupBy("column_name", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.count("value").cast("long").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.sum("n").cast("long").alias("row_count"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, ord int")
    out = names.join(stats, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "ord",
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).alias("distinct_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).alias("null_count"))
    if date_columns:
        ranges = df.agg(*[x for c, e in date_columns.items()
                          for x in (F.min(e).alias(f"min_{c}"), F.max(e).alias(f"max_{c}"))])
        dates = ranges.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_date"),
                     F.col(f"max_{c}").alias("max_date")) for c in date_columns])).alias("d")).select("d.*")
        out = out.join(F.broadcast(dates), "column_name", "left")
    else:
        out = out.withColumn("min_date", F.lit(None).cast("date")).withColumn("max_date", F.lit(None).cast("date"))
    return out.select("table_name", "column_name", "row_count", "distinct_count", "null_count",
                      F.when(F.col("row_count") > 0, F.col("null_count") * 100.0 / F.col("row_count")).alias("null_pct"),
                      "min_date", "max_date")


def approx_profile(df: DataFrame, date_columns: dict[str, Column] | None = None,
                   lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per column: exact rows and nulls, and a sketch estimate of distinct values.

    Cells are unpivoted to (column, value) and aggregated per column: each task
    keeps one sketch per column and only those sketches are shuffled, so the
    cost does not grow with the number of distinct values."""
    date_columns = date_columns or {}
    spark = df.sparkSession
    stats = _stack_values(df).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_count"),
        distinct_estimate(F.col("value"), lg_k).alias("distinct_estimate"))
    names = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    out = names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).alias("null_count"),
        F.coalesce(F.col("distinct_estimate"), F.lit(0.0)).alias("distinct_estimate"))
    if date_columns:
        ranges = df.agg(*[x for c, e in date_columns.items()
                          for x in (F.min(e).alias(f"min_{c}"), F.max(e).alias(f"max_{c}"))])
        dates = ranges.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_date"),
                     F.col(f"max_{c}").alias("max_date")) for c in date_columns])).alias("d")).select("d.*")
        out = out.join(F.broadcast(dates), "column_name", "left")
    else:
        out = out.withColumn("min_date", F.lit(None).cast("date")).withColumn("max_date", F.lit(None).cast("date"))
    return out.select("column_name", "row_count", "null_count",
                      F.when(F.col("row_count") > 0, F.col("null_count") * 100.0 / F.col("row_count")).alias("null_pct"),
                      "distinct_estimate", "min_date", "max_date")
