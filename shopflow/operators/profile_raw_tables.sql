-- Every column of the three raw tables: rows, distinct non-null values, nulls, date range.
WITH ev AS (
  SELECT _id, CAST(time_stamp AS VARCHAR) AS time_stamp, ip, user_agent, resolution, user_id_db, device_id,
         store_id, local_time, current_url, referrer_url, email_address, collection, product_id, order_id,
         option, cart_products, utm_source, utm_medium, api_version, show_recommendation,
         CAST(recommendation AS VARCHAR) AS recommendation, viewing_product_id FROM raw_events
), loc AS (
  SELECT * FROM ip_location
), pay AS (
  SELECT product_id, source_url, url_type, CAST(epoch_us(crawled_at) AS VARCHAR) AS crawled_at,
         CAST(http_status AS VARCHAR) AS http_status, react_data FROM product_payloads
), cells AS (
  SELECT 'raw_events' AS table_name, column_name, value
  FROM ev UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'ip_location', column_name, value
  FROM loc UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'product_payloads', column_name, value
  FROM pay UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), stats AS (
  SELECT table_name, column_name, count(*)::BIGINT AS row_count, count(DISTINCT value)::BIGINT AS distinct_count,
    count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count
  FROM cells GROUP BY ALL
), dates AS (
  SELECT 'raw_events' AS table_name, 'time_stamp' AS column_name,
    min(CAST(make_timestamp(time_stamp * 1000000) AS DATE)) AS min_date,
    max(CAST(make_timestamp(time_stamp * 1000000) AS DATE)) AS max_date FROM raw_events
  UNION ALL
  SELECT 'product_payloads', 'crawled_at', min(CAST(timezone('UTC', crawled_at) AS DATE)),
    max(CAST(timezone('UTC', crawled_at) AS DATE)) FROM product_payloads
)
SELECT s.table_name, s.column_name, s.row_count, s.distinct_count, s.null_count,
  CASE WHEN s.row_count > 0 THEN s.null_count * 100.0 / s.row_count END AS null_pct, d.min_date, d.max_date
FROM stats s LEFT JOIN dates d ON s.table_name = d.table_name AND s.column_name = d.column_name
