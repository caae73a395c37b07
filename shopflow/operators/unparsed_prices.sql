-- uses: _cart_options
-- Lines (options or not) whose price text gave no number, per store, currency and price text.
WITH merged AS (
  SELECT DISTINCT event_id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
    product_id, order_qty, price_raw, currency
  FROM _cart_options WHERE product_id IS NOT NULL
), t AS (
  SELECT event_id, store_id, price_raw,
    nullif(regexp_replace(currency, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS currency,
    CASE WHEN contains(price_raw, '''') THEN replace(price_raw, '''', '')
         WHEN regexp_matches(price_raw, '[0-9],[0-9]{2}\z') THEN replace(replace(price_raw, '.', ''), ',', '.')
         WHEN regexp_matches(price_raw, '[0-9]\.[0-9]{2}\z') THEN replace(price_raw, ',', '') END AS price_text
  FROM merged
)
SELECT store_id, currency, price_raw, count(*)::BIGINT AS lines, count(DISTINCT event_id)::BIGINT AS events
FROM t
WHERE NOT coalesce(regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z'), false)
GROUP BY ALL
