-- uses: stg_checkout_lines, dim_date
-- Sales per calendar day and currency from staged lines.
SELECT o.order_date, o.currency, o.currency_name, d.year, d.month, d.week_of_year,
  count(DISTINCT o.order_id)::BIGINT AS total_orders, count(*)::BIGINT AS total_line_items,
  sum(o.order_qty)::BIGINT AS total_quantity,
  CAST(round(sum(CAST(o.sales_amount AS DECIMAL(28, 9))), 2) AS DOUBLE) AS total_sales_amount,
  -- exact mean in cents, half away from zero, by integer arithmetic (amounts are not negative)
  CAST((2 * sum(CAST(CAST(o.sales_amount AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT)) + 10000000 * count(o.sales_amount))
       // (20000000 * nullif(count(o.sales_amount), 0)) AS DOUBLE) / 100 AS avg_order_value
FROM stg_checkout_lines o JOIN dim_date d ON o.order_date = d.full_date
GROUP BY ALL
