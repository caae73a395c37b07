import os

from shopflow.plans import models
from shopflow.plans.warehouse import LAYERS, STAGING, model_path, read_model
from tests.helpers import rows


def test_build_report_counts_every_model(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    report = {r.model: (r.layer, r.row_count) for r in models.build_warehouse(spark, d, scratch_dir).collect()}
    assert len(report) == 13
    assert report["dim_date"] == ("core", 365)
    assert report["stg_checkout_lines"][0] == "staging"
    assert report["fact_sales_order_detail"][1] >= report["stg_checkout_lines"][1]


def test_stored_models_hold_the_newest_build(spark, data_root, scratch_dir):
    older, newer = (os.path.join(data_root, d) for d in ("odd", "sf0.001"))
    for d in (older, newer):
        models.build_warehouse(spark, d, scratch_dir)
    wh = models._wh(spark, newer)
    for name in LAYERS:
        if name not in STAGING:
            assert rows(read_model(spark, model_path(scratch_dir, name))) == rows(getattr(wh, name)), name
    # One model alone is replaced the same way.
    replaced = rows(models.mart_time_trends(spark, older, scratch_dir))
    assert replaced == rows(read_model(spark, model_path(scratch_dir, "mart_time_trends")))
    assert replaced != rows(wh.mart_time_trends)
