import datetime as dt
import os

from shopflow.operators import catalog
from shopflow.sources.schemas import FETCHED_PAGES


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_latest_page_of_each_target_is_read(spark, scratch_dir):
    day = dt.datetime(2020, 5, 1)
    pages = [("1", "u1", 200, day, "old"), ("1", "u1", 200, day + dt.timedelta(1), "new"), ("1", "u0", 200, day + dt.timedelta(1), "other"),
             ("2", "u2", None, day, None), ("3", "u3", 200, day, "not asked for"), (None, "u4", 200, day, "no product")]
    spark.createDataFrame(pages, FETCHED_PAGES).repartition(3).write.parquet(f"{scratch_dir}/pages")
    targets = spark.createDataFrame([("1", "ip"), ("2", "ip"), ("4", "ip")], "product_id string, ip string")
    found = catalog.latest_pages(spark.read.parquet(f"{scratch_dir}/pages"), targets)
    assert _sorted(found) == [("1", "ip", 200, "new"), ("2", "ip", None, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "html" in line]
