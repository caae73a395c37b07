"""Marts over the sales fact, its fan-out report, and the daily sales slice over staged lines.

The fact repeats a staged line once per match in each dimension. The marts count those
repeats without building them: each line carries the number of its fact rows as a weight.

Money is summed exactly: each DOUBLE amount is taken at its shortest decimal
representation, summed as DECIMAL, rounded half away from zero to 2 places and
returned as DOUBLE, so results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.operators.facts import count_copies

MONEY = "decimal(38,9)"


def money_sum(col: str, copies: str | None = None) -> Column:
    """Sum of an amount, each value taken ``copies`` times (a column; once by default)."""
    exact, rough = _amounts(col, copies)
    return _settled(col, exact, F.try_sum(exact), F.sum(rough))


def money_avg(col: str, copies: str | None = None) -> Column:
    """Mean of an amount, each value taken ``copies`` times (a column; once by default)."""
    exact, rough = _amounts(col, copies)
    times = F.sum(F.when(F.col(col).isNotNull(), F.col(copies) if copies else F.lit(1)))
    return _settled(col, exact, F.try_sum(exact) / times, F.sum(rough) / times)


def _amounts(col: str, copies: str | None) -> tuple[Column, Column]:
    if copies is None:
        return F.col(col).try_cast(MONEY), F.col(col)
    # The product of these two types is MONEY, so no decimal is cut.
    return F.col(col).try_cast("decimal(28,9)") * F.col(copies).try_cast("decimal(9,0)"), F.col(col) * F.col(copies)


def _settled(col: str, exact: Column, result: Column, rough: Column) -> Column:
    """The exact result, or that of the DOUBLE values if an amount has too many whole digits
    (over 29, or over 19 with copies)."""
    fits = F.count(exact) == F.count(col)
    return F.coalesce(F.when(fits, F.round(result, 2).cast("double")), F.round(rough, 2))


def _orders() -> Column:
    return F.countDistinct("order_id").alias("total_orders")


def _lines() -> Column:
    return F.sum("copies").alias("total_line_items")


def _quantity() -> Column:
    return F.sum(F.col("order_qty") * F.col("copies")).cast("long").alias("total_quantity")


def _sales() -> Column:
    return money_sum("sales_amount", "copies").alias("total_sales_amount")


def _unknown(col: str, alias: str | None = None) -> Column:
    return F.coalesce(F.col(col), F.lit("Unknown")).alias(alias or col)


def _dated(lines: DataFrame, dim_date: DataFrame, columns: list[str]) -> DataFrame:
    """Lines with calendar columns, null outside the calendar; its size is bounded by its days."""
    calendar = F.broadcast(dim_date.select("full_date", *columns))
    return lines.join(calendar, F.col("order_date") == F.col("full_date"), "left")


def _with_customers(joined: DataFrame, keys: list[Column | str], mart: DataFrame) -> DataFrame:
    """``mart`` with ``unique_customers``. All customer keys of a device meet each of its
    lines, so a group's customers are those of its distinct devices."""
    names = mart.columns[:len(keys)]
    customers = (joined.groupBy(*keys, "device_id").agg(F.max("device_id_rows").alias("n"))
                 .groupBy(*names).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unique_customers"))
                 .withColumnsRenamed({c: f"of_{c}" for c in names}))
    return mart.join(customers, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in names]).select(
        *names, "total_orders", "unique_customers", "total_line_items", "total_quantity", "total_sales_amount")


def mart_revenue_summary(lines: DataFrame, parents: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Orders, lines, quantity, sales and per-line average by day, product class,
    place, store country, currency, metal and stone."""
    weighted = count_copies(lines, parents, {"product_id": ["category_name", "product_type", "gender"],
                                             "ip": ["country_name", "region_name"], "store_id": ["store_country"]})
    keys = [F.col("full_date").alias("order_date"), "year", "month", "month_name", "week_of_year",
            _unknown("category_name"), _unknown("product_type"), _unknown("gender"),
            _unknown("country_name"), _unknown("region_name"), _unknown("store_country"),
            "currency", "currency_name", _unknown("alloy_name", "metal_type"), _unknown("stone_name", "stone_type")]
    return _dated(weighted, dim_date, ["year", "month", "month_name", "week_of_year"]).groupBy(*keys).agg(
        _orders(), _lines(), _quantity(), _sales(), money_avg("sales_amount", "copies").alias("avg_order_value"))


def mart_geographic_distribution(lines: DataFrame, parents: dict[str, DataFrame],
                                 by_currency: bool = False) -> DataFrame:
    """Orders, customers, lines, quantity and sales per located place. Rows without
    a place or with a null country name are left out. ``by_currency`` splits the
    groups by currency so amounts in different currencies are never added."""
    place = ["country_code", "country_name", "region_name", "city_name"]
    joined = count_copies(lines, parents, {"ip": place}).where(F.col("country_name").isNotNull())
    keys = place + (["currency", "currency_name"] if by_currency else [])
    return _with_customers(joined, keys, joined.groupBy(*keys).agg(_orders(), _lines(), _quantity(), _sales()))


def mart_product_performance(lines: DataFrame, parents: dict[str, DataFrame], dim_date: DataFrame,
                             by_currency: bool = False) -> DataFrame:
    """Orders, quantity and sales per matched product, metal, stone and month."""
    product = ["product_name", "category_name", "product_type", "gender", "collection_name",
               "base_price", "min_price", "max_price"]
    joined = _dated(count_copies(lines, parents, {"product_id": product}).where(F.col("product_id_rows").isNotNull()),
                    dim_date, ["year", "month", "month_name"])
    keys = ["product_id", *product, F.col("alloy_name").alias("metal_type"), F.col("stone_name").alias("stone_type"),
            "year", "month", "month_name"] + (["currency", "currency_name"] if by_currency else [])
    return joined.groupBy(*keys).agg(_orders(), _quantity(), _sales())


def mart_time_trends(lines: DataFrame, parents: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """Orders, customers, lines, quantity and sales per day, store country, currency."""
    day = ["year", "month", "month_name", "week_of_year", "day_of_week", "day_name", "is_weekend"]
    joined = _dated(count_copies(lines, parents, {"store_id": ["store_country"]}), dim_date, day)
    keys = [F.col("full_date").alias("order_date"), *day, "store_country", "currency", "currency_name"]
    return _with_customers(joined, keys, joined.groupBy(*keys).agg(_orders(), _lines(), _quantity(), _sales()))


def fact_fanout_report(lines: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """How far the fact's joins multiply staged lines and inflate sales (one row)."""
    rows = F.coalesce(F.sum("copies"), F.lit(0))
    return count_copies(lines, parents).agg(
        F.count("*").alias("staged_lines"), rows.alias("fact_rows"), (rows - F.count("*")).alias("extra_rows"),
        F.count_if(F.col("copies") > 1).alias("lines_multiplied"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("max_copies"),
        money_sum("sales_amount").alias("staged_sales"), money_sum("sales_amount", "copies").alias("fact_sales"))


def daily_sales_by_currency(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """What was sold each calendar day in each currency, from staged lines."""
    cal = F.broadcast(dim_date.select(F.col("full_date").alias("order_date"), "year", "month", "week_of_year"))
    joined = lines.join(cal, "order_date", "inner")
    return joined.groupBy("order_date", "currency", "currency_name", "year", "month", "week_of_year").agg(
        _orders(), F.count("*").alias("total_line_items"),
        F.sum("order_qty").cast("long").alias("total_quantity"),
        money_sum("sales_amount").alias("total_sales_amount"),
        money_avg("sales_amount").alias("avg_order_value"))
