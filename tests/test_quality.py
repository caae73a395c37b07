import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import quality


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert quality.check_unique(df, "m", "k").first().failures == 1
    nn = quality.check_not_null(df, "m", ["k"]).first()
    assert (nn.test, nn.failures) == ("not_null", 2)


def test_relationships_split_unknown_null_and_orphans(spark):
    fact = spark.createDataFrame([(1,), (-1,), (None,), (7,), (7,)], "product_key bigint")
    parent = spark.createDataFrame([(1,), (2,)], "product_key bigint")
    r = quality.check_relationships(fact, {"product_key": ("dim_product", parent)}).first()
    assert (r.fact_rows, r.null_keys, r.unknown_keys, r.orphans, r.status) == (5, 1, 1, 2, "fail")


def test_profile_matches_pandas(spark):
    pdf_rows = [("a", 1, dt.datetime(2020, 4, 1, 23)), ("a", None, dt.datetime(2020, 4, 3)),
                (None, 2, None), ("b", 2, dt.datetime(2020, 4, 2))]
    df = spark.createDataFrame(pdf_rows, "s string, n bigint, t timestamp")
    prof = {r.column_name: r for r in quality.profile_table(df, "x", {"t": F.to_date("t")}).collect()}
    assert (prof["s"].distinct_count, prof["s"].null_count, prof["s"].null_pct) == (2, 1, 25.0)
    assert (prof["n"].distinct_count, prof["t"].min_date, prof["t"].max_date) == (2, dt.date(2020, 4, 1), dt.date(2020, 4, 3))
    approx = {r.column_name: r for r in quality.approx_profile(df).collect()}
    assert approx["s"].distinct_estimate == 2.0 and approx["n"].null_count == 1
