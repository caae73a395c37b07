"""Dense surrogate keys without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task. Here rows are range-partitioned on the sort key, sorted within partitions,
tagged with their partition and position, and written to the shared checkpoint
folder so both passes see identical rows; each row's key is the number of rows in
earlier partitions plus its position. Only one row per partition is aggregated
and broadcast, a size bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.session import checkpoint_root, shuffle_partitions


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_key(df: DataFrame, order_cols: list[str], key_name: str,
              num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order_cols`` (nulls first,
    strings in code point order). Rows equal in all order columns are
    interchangeable, so keys do not depend on the input partitioning."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    tagged = (df.repartitionByRange(n, *_order(order_cols))
              .sortWithinPartitions(*_order(order_cols))
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_tag"), 33)
    tagged = tagged.withColumn("_part", part).withColumn(
        "_pos", F.col("_row_tag") - F.shiftleft(F.col("_part"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
    return keyed.drop("_row_tag", "_part", "_pos", "_offset")
