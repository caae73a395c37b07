"""Physical-plan properties that matter at scale."""

import os

import pytest

from shopflow.plans import models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [models.stg_checkout_lines, models.profile_raw_tables,
                                 
                                 models.approx_daily_visitors])
def test_no_python_and_no_loop_joins(spark, d, job):
    text = plan(job(spark, d))
    assert not any(n in text for n in PYTHON_NODES)
    assert not any(n in text for n in LOOP_JOINS)


def test_marts_join_lookups_without_building_the_fact(spark, d):
    wh = models._wh(spark, d)
    for model in (wh.fact_sales_order_detail, wh.mart_revenue_summary, wh.mart_time_trends):
        assert not any(n in plan(model) for n in PYTHON_NODES + LOOP_JOINS)
    assert "customer_key" in plan(wh.fact_sales_order_detail)
    for mart in (wh.mart_revenue_summary, wh.mart_time_trends, wh.mart_geographic_distribution, wh.mart_product_performance):
        assert "customer_key" not in plan(mart)


def test_checkout_filter_and_columns_reach_the_scan(spark, d):
    text = plan(models.stg_checkout_lines(spark, d))
    assert "PushedFilters: [IsNotNull(collection), EqualTo(collection,checkout_success), IsNotNull(cart_products)]" in text
    assert "user_agent" not in text.split("ReadSchema:")[1].split("\n")[0]
