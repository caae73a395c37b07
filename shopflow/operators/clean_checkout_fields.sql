-- Event-level cleaning of checkout events, one row per raw row.
SELECT _id AS event_id, regexp_replace(order_id, '\.0\z', '') AS order_id,
  nullif(regexp_replace(email_address, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS email_address,
  make_timestamp(time_stamp * 1000000) AS event_timestamp,
  CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS order_date
FROM raw_events WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
