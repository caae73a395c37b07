-- Cart elements of checkout events with their options exploded (one row with null
-- option fields when the element has no option array), 0-based positions kept.
WITH carts AS (
  SELECT *, try_cast(cart_products AS JSON) AS cart
  FROM raw_events
  WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
), elems AS (
  SELECT _id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
         unnest(json_extract(cart, '$[*]')) AS e, generate_subscripts(json_extract(cart, '$[*]'), 1) - 1 AS line_position
  FROM carts WHERE json_type(cart) = 'ARRAY'
), fields AS (
  SELECT _id AS event_id, order_id, ip, device_id, email_address, store_id, time_stamp, local_time, current_url,
    line_position::BIGINT AS line_position,
    CASE WHEN json_type(e, '$.product_id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.product_id') END AS product_id,
    try_cast(CASE WHEN json_type(e, '$.amount') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.amount') END AS BIGINT) AS order_qty,
    CASE WHEN json_type(e, '$.price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.price') END AS price_raw,
    CASE WHEN json_type(e, '$.currency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.currency') END AS currency,
    CASE WHEN json_type(e, '$.option') = 'ARRAY' AND json_array_length(e, '$.option') > 0
         THEN json_extract(e, '$.option[*]') END AS opts
  FROM elems
), with_opts AS (
  SELECT * EXCLUDE (opts), true AS has_options, unnest(opts) AS o FROM fields WHERE opts IS NOT NULL
  UNION ALL
  SELECT * EXCLUDE (opts), false AS has_options, NULL::JSON AS o FROM fields WHERE opts IS NULL
)
SELECT * EXCLUDE (o),
  CASE WHEN json_type(o, '$.option_label') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.option_label') END AS option_label,
  CASE WHEN json_type(o, '$.value_label') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.value_label') END AS value_label,
  CASE WHEN json_type(o, '$.value_id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(o, '$.value_id') END AS value_id
FROM with_opts
