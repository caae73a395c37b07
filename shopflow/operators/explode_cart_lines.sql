-- One row per element of each checkout cart that is a JSON array.
WITH carts AS (
  SELECT _id, order_id, try_cast(cart_products AS JSON) AS cart
  FROM raw_events
  WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
), elems AS (
  SELECT _id, order_id, unnest(json_extract(cart, '$[*]')) AS e
  FROM carts WHERE json_type(cart) = 'ARRAY'
)
SELECT _id AS event_id, order_id,
  CASE WHEN json_type(e, '$.product_id') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.product_id') END AS product_id,
  try_cast(CASE WHEN json_type(e, '$.amount') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.amount') END AS BIGINT) AS order_qty,
  CASE WHEN json_type(e, '$.price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.price') END AS price_raw,
  CASE WHEN json_type(e, '$.currency') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(e, '$.currency') END AS currency
FROM elems
