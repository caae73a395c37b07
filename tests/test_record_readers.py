"""Records that are easy to lose or alter when they are read; all values are made up."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.operators.marts import money_avg, money_sum

HEADER = "ip,country_code,country_name,region,city"


def test_json_is_whole_and_numbers_stay_as_written(spark):
    texts = ['[{"p": 1.50}]', '[{"p": 1e3}]', '[{"p": "1.50 -2"}]', '[{"p": 1}] oops', '[{"p": 01}]', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(J.member_text(F.get(J.parse_array(F.col("t")), F.lit(0)), "p")).collect()]
    assert got == ["1.50", "1e3", "1.50 -2", None, None, None, None]


def test_money_of_any_size(spark):
    sums = lambda *values: tuple(spark.createDataFrame([(v,) for v in values], "m double")
                                 .agg(money_sum("m"), money_avg("m")).first())
    assert sums(0.1, 0.2, None) == (0.3, 0.15)
    assert sums(99999999999999999999.0, 1.0)[0] == 1e20
    assert sums(1e300, 1e300) == (2e300, 1e300)
    assert sums(None) == (None, None)
