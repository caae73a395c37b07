"""Jobs over the raw tables in ``tables_dir`` that return one model or report.

Each function takes (spark, tables_dir) and returns a DataFrame; options of the
underlying operators are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.calendar import utc_date, utc_date_of_epoch
from shopflow.operators import behaviour, checkout, dimensions, facts, quality, staging, visitors
from shopflow.plans.warehouse import PARENTS, Warehouse, build_warehouse as _build, model_path, read_model, write_model
from shopflow.session import new_work_dir
from shopflow.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_events(spark, tables_dir)


# checkout staging
def filter_checkouts(spark, tables_dir):
    return checkout.filter_checkouts(_events(spark, tables_dir))


def explode_cart_lines(spark, tables_dir):
    return checkout.explode_cart_lines(_events(spark, tables_dir))


def pivot_line_options(spark, tables_dir):
    return checkout.pivot_line_options(_events(spark, tables_dir))


def clean_checkout_fields(spark, tables_dir):
    return checkout.clean_checkout_fields(_events(spark, tables_dir))


def name_currencies(spark, tables_dir):
    return checkout.name_currencies(_events(spark, tables_dir))


def normalize_prices(spark, tables_dir):
    return checkout.normalize_prices(_events(spark, tables_dir))


def stg_checkout_lines(spark, tables_dir, **options):
    return checkout.stg_checkout_lines(_events(spark, tables_dir), **options)


def stg_checkout_lines_keep_optionless(spark, tables_dir):
    return checkout.stg_checkout_lines(_events(spark, tables_dir), keep_optionless=True)


def stg_checkout_lines_by_position(spark, tables_dir):
    return checkout.stg_checkout_lines(_events(spark, tables_dir), by_position=True)


def unparsed_prices(spark, tables_dir):
    return checkout.unparsed_prices(_events(spark, tables_dir))


def rejected_checkout_events(spark, tables_dir):
    return checkout.rejected_checkout_events(_events(spark, tables_dir))


def mask_pii(spark, tables_dir):
    return dimensions.mask_pii(checkout.stg_checkout_lines(_events(spark, tables_dir)))


def store_country_from_url(spark, tables_dir, brand: str = "shop"):
    return dimensions.store_country_from_url(_events(spark, tables_dir), brand)


# staging of lookups
def stg_ip_location(spark, tables_dir):
    return staging.stg_ip_location(tables.ip_location(spark, tables_dir))


def stg_products(spark, tables_dir):
    return staging.stg_products(tables.product_payloads(spark, tables_dir))


def standardize_products(spark, tables_dir):
    return staging.standardize_products(stg_products(spark, tables_dir))


# star schema
def _wh(spark, tables_dir) -> Warehouse:
    return Warehouse.from_tables(spark, tables_dir)


def _stored(spark, tables_dir, name: str, output_dir: str | None) -> DataFrame:
    """Build one model, replace its table under ``output_dir`` (by default a new folder), and return it."""
    return write_model(getattr(_wh(spark, tables_dir), name),
                       model_path(output_dir or new_work_dir(spark, "warehouse"), name))


def dim_customer(spark, tables_dir):
    return _wh(spark, tables_dir).dim_customer


def dim_product(spark, tables_dir):
    return dimensions.dim_product(stg_products(spark, tables_dir))


def dim_location(spark, tables_dir):
    return dimensions.dim_location(stg_ip_location(spark, tables_dir))


def dim_store(spark, tables_dir, brand: str = "shop"):
    return dimensions.dim_store(checkout.stg_checkout_lines(_events(spark, tables_dir)), brand)


def dim_date(spark, tables_dir, start: str = dimensions.CALENDAR_START, days: int = dimensions.CALENDAR_DAYS):
    return dimensions.dim_date(spark, start, days)


def resolve_location_keys(spark, tables_dir):
    stg_ip = stg_ip_location(spark, tables_dir)
    return facts.resolve_location_keys(checkout.stg_checkout_lines(_events(spark, tables_dir)), stg_ip,
                                       dimensions.dim_location(stg_ip))


def fact_sales_order_detail(spark, tables_dir, output_dir: str | None = None):
    return _stored(spark, tables_dir, "fact_sales_order_detail", output_dir)


def fact_one_row_per_key(spark, tables_dir, place_match: str = "exact"):
    wh = _wh(spark, tables_dir)
    return facts.fact_one_row_per_key(wh.stg_checkout_lines, wh.stg_ip_location, wh.customers_keyed,
                                      wh.dim_product, wh.dim_location, wh.stores_keyed, wh.dim_date,
                                      place_match=place_match)


def mart_revenue_summary(spark, tables_dir, output_dir: str | None = None):
    return _stored(spark, tables_dir, "mart_revenue_summary", output_dir)


def mart_geographic_distribution(spark, tables_dir, output_dir: str | None = None):
    return _stored(spark, tables_dir, "mart_geographic_distribution", output_dir)


def mart_geographic_by_currency(spark, tables_dir):
    return _wh(spark, tables_dir).mart_geographic_by_currency


def mart_product_performance(spark, tables_dir, output_dir: str | None = None):
    return _stored(spark, tables_dir, "mart_product_performance", output_dir)


def mart_product_performance_by_currency(spark, tables_dir):
    return _wh(spark, tables_dir).mart_product_performance_by_currency


def mart_time_trends(spark, tables_dir, output_dir: str | None = None):
    return _stored(spark, tables_dir, "mart_time_trends", output_dir)


def daily_sales_by_currency(spark, tables_dir):
    events = _events(spark, tables_dir)
    from shopflow.operators import marts
    return marts.daily_sales_by_currency(checkout.stg_checkout_lines(events), dimensions.dim_date(spark))


def build_warehouse(spark, tables_dir, output_dir: str | None = None):
    return _build(_wh(spark, tables_dir), output_dir or new_work_dir(spark, "warehouse"))


# visits, carts and customers
def store_conversion_daily(spark, tables_dir):
    return behaviour.store_conversion_daily(_events(spark, tables_dir))


def product_event_funnel(spark, tables_dir):
    return behaviour.product_event_funnel(_events(spark, tables_dir), stg_checkout_lines(spark, tables_dir))


def sessionize_events(spark, tables_dir, gap: int = behaviour.SESSION_GAP):
    return behaviour.sessionize_events(_events(spark, tables_dir), gap)


def abandoned_carts(spark, tables_dir):
    return behaviour.abandoned_carts(_events(spark, tables_dir), stg_checkout_lines_keep_optionless(spark, tables_dir))


def attribute_orders_to_campaigns(spark, tables_dir):
    return behaviour.attribute_orders_to_campaigns(_events(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    return behaviour.products_bought_together(stg_checkout_lines_keep_optionless(spark, tables_dir))


def link_customer_devices(spark, tables_dir):
    return behaviour.link_customer_devices(_events(spark, tables_dir))


def customer_retention_weekly(spark, tables_dir):
    return visitors.customer_retention_weekly(_events(spark, tables_dir), link_customer_devices(spark, tables_dir))


def recommendation_effect(spark, tables_dir):
    return visitors.recommendation_effect(_events(spark, tables_dir))


def option_demand(spark, tables_dir):
    return visitors.option_demand(_events(spark, tables_dir), stg_checkout_lines(spark, tables_dir))


# checks and reports
def data_tests(spark, tables_dir):
    return _wh(spark, tables_dir).data_tests


def check_relationships(spark, tables_dir, output_dir: str | None = None):
    """Check the warehouse stored under ``output_dir``, of which it reads the keys alone; without
    one, the models are built."""
    if output_dir is None:
        return _wh(spark, tables_dir).check_relationships
    stored = lambda name: read_model(spark, model_path(output_dir, name))
    return quality.check_relationships(stored("fact_sales_order_detail"), {k: (m, stored(m)) for k, m in PARENTS.items()})


def fact_fanout_report(spark, tables_dir):
    return _wh(spark, tables_dir).fact_fanout_report


def dimension_key_variants(spark, tables_dir):
    return _wh(spark, tables_dir).dimension_key_variants


def event_type_counts(spark, tables_dir):
    return quality.event_type_counts(_events(spark, tables_dir))


def daily_event_counts(spark, tables_dir):
    return quality.daily_event_counts(_events(spark, tables_dir))


def approx_daily_visitors(spark, tables_dir):
    return quality.approx_daily_visitors(_events(spark, tables_dir))


def scan_events(spark, tables_dir, types: list[str] | None = None, columns: list[str] | None = None):
    return quality.scan_events(_events(spark, tables_dir), types, columns)


def profile_raw_tables(spark, tables_dir):
    events = _events(spark, tables_dir)
    parts = [
        quality.profile_table(events, "raw_events", {"time_stamp": utc_date_of_epoch(F.col("time_stamp"))}),
        quality.profile_table(tables.ip_location(spark, tables_dir), "ip_location"),
        quality.profile_table(tables.product_payloads(spark, tables_dir), "product_payloads",
                              {"crawled_at": utc_date(F.col("crawled_at"))}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_profile_raw_events(spark, tables_dir):
    return quality.approx_profile(_events(spark, tables_dir),
                                  {"time_stamp": utc_date_of_epoch(F.col("time_stamp"))})


def check_expectations(spark, tables_dir, rules=quality.DEFAULT_EXPECTATIONS, tolerance: float = 0.1):
    """Headline metrics of the enrichment run against expected targets."""
    from shopflow.operators import catalog, geo

    events = _events(spark, tables_dir)
    coverage = geo.geolocation_coverage(geo.resolve_ips(geo.distinct_ips(events), tables.ip_ranges(spark, tables_dir)))
    names = catalog.name_coverage(catalog.name_products_from_urls(
        catalog.build_product_catalog(catalog.product_candidates(events))))

    def listed(row: DataFrame, **metrics: str) -> DataFrame:
        """One row per metric, so that what several of them read is computed once."""
        return row.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(column).cast("double")
                                                      .alias("actual")) for name, column in metrics.items()])))

    metrics = (listed(events.agg(F.count("*").alias("n")), total_events="n")
               .unionByName(listed(coverage, unique_ips="total_ips", ip_errors="error_ips"))
               .unionByName(listed(names, unique_products="total", name_coverage="named_pct")))
    return quality.check_expectations(metrics, rules, tolerance)
