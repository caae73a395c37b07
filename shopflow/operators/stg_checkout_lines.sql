-- Staged checkout lines: carts exploded, alloy/diamond options pivoted, equal lines
-- of an event merged, event fields cleaned, currencies named, prices parsed.
WITH carts AS (
  SELECT *, try_cast(cart_products AS JSON) AS cart
  FROM raw_events
  WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
), elems AS (
  SELECT _id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
         unnest(json_extract(cart, '$[*]')) AS e
  FROM carts WHERE json_type(cart) = 'ARRAY'
), fields AS (
  SELECT _id AS event_id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
    CASE WHEN json_type(e, '$.product_id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.product_id') END AS product_id,
    try_cast(CASE WHEN json_type(e, '$.amount') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.amount') END AS BIGINT) AS order_qty,
    CASE WHEN json_type(e, '$.price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.price') END AS price_raw,
    CASE WHEN json_type(e, '$.currency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.currency') END AS currency,
    CASE WHEN json_type(e, '$.option') = 'ARRAY' AND json_array_length(e, '$.option') > 0
         THEN json_extract(e, '$.option[*]') END AS opts
  FROM elems
), options AS (
  SELECT * EXCLUDE (opts), unnest(opts) AS o FROM fields WHERE opts IS NOT NULL
), labeled AS (
  SELECT * EXCLUDE (o),
    CASE WHEN json_type(o, '$.option_label') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.option_label') END AS option_label,
    CASE WHEN json_type(o, '$.value_label') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.value_label') END AS value_label,
    CASE WHEN json_type(o, '$.value_id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.value_id') END AS value_id
  FROM options
), merged AS (
  SELECT event_id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
         product_id, order_qty, price_raw, currency,
         max(CASE WHEN option_label = 'alloy' THEN value_label END) AS alloy_name,
         max(CASE WHEN option_label = 'alloy' THEN value_id END) AS alloy_id,
         max(CASE WHEN option_label = 'diamond' THEN value_label END) AS stone_name,
         max(CASE WHEN option_label = 'diamond' THEN value_id END) AS stone_id
  FROM labeled
  GROUP BY ALL
), cleaned AS (
  SELECT *,
    nullif(regexp_replace(currency, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS cur,
    CASE WHEN contains(price_raw, '''') THEN replace(price_raw, '''', '')
         WHEN regexp_matches(price_raw, '[0-9],[0-9]{2}\z') THEN replace(replace(price_raw, '.', ''), ',', '.')
         WHEN regexp_matches(price_raw, '[0-9]\.[0-9]{2}\z') THEN replace(price_raw, ',', '') END AS price_text
  FROM merged
  WHERE product_id IS NOT NULL
)
SELECT event_id,
  regexp_replace(order_id, '\.0\z', '') AS order_id,
  ip, device_id,
  nullif(regexp_replace(email_address, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS email_address,
  store_id,
  make_timestamp(time_stamp * 1000000) AS event_timestamp,
  CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS order_date,
  local_time, current_url, product_id, order_qty,
  cur AS currency,
  coalesce(m.currency_name, 'Unknown') AS currency_name,
  alloy_name, alloy_id, stone_name, stone_id,
  CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(price_text AS DOUBLE) END AS sales_amount
FROM cleaned
LEFT JOIN (VALUES
  ('€', 'Euro'), ('£', 'British Pound'), ('$', 'US Dollar'), ('kr', 'Scandinavian Krone'),
  ('CHF', 'Swiss Franc'), ('AU $', 'Australian Dollar'), ('CAD $', 'Canadian Dollar'), ('Kč', 'Czech Koruna'),
  ('Ft', 'Hungarian Forint'), ('zł', 'Polish Zloty'), ('MXN $', 'Mexican Peso'), ('SGD $', 'Singapore Dollar'),
  ('CLP', 'Chilean Peso'), ('лв.', 'Bulgarian Lev'), ('kn', 'Croatian Kuna'), ('NZD $', 'New Zealand Dollar'),
  ('₺', 'Turkish Lira'), ('COP $', 'Colombian Peso'), ('PEN S/.', 'Peruvian Sol'), ('₱', 'Philippine Peso'),
  (' din.', 'Serbian Dinar'), ('HKD $', 'Hong Kong Dollar'), ('₫', 'Vietnamese Dong'), ('GTQ Q', 'Guatemalan Quetzal'),
  ('Lei', 'Romanian Leu'), ('CRC ₡', 'Costa Rican Colon'), ('USD $', 'US Dollar'), ('￥', 'Japanese Yen'),
  ('₹', 'Indian Rupee'), ('UYU', 'Uruguayan Peso'), ('₲', 'Paraguayan Guarani'), ('DOP $', 'Dominican Peso'),
  ('BOB Bs', 'Bolivian Boliviano'), ('R$', 'Brazilian Real')
) AS m(symbol, currency_name) ON m.symbol = cleaned.cur
