-- Checkout events that stage no line, with the first reason that applies.
WITH c AS (
  SELECT _id, order_id, store_id, cart_products, try_cast(cart_products AS JSON) AS j
  FROM raw_events WHERE collection = 'checkout_success'
), e AS (
  SELECT _id, order_id, store_id, cart_products,
    CASE WHEN json_type(j) = 'ARRAY' THEN j END AS cart
  FROM c
), lines AS (
  SELECT _id, unnest(json_extract(cart, '$[*]')) AS x FROM e WHERE cart IS NOT NULL
), flags AS (
  SELECT _id,
    bool_or(json_type(x, '$.option') = 'ARRAY' AND json_array_length(x, '$.option') > 0) AS any_opts,
    bool_or(json_type(x, '$.option') = 'ARRAY' AND json_array_length(x, '$.option') > 0
            AND json_type(x, '$.product_id') NOT IN ('OBJECT', 'ARRAY', 'NULL')) AS any_good
  FROM lines GROUP BY _id
), r AS (
  SELECT e._id AS event_id, e.order_id, e.store_id,
    CASE WHEN e.cart_products IS NULL THEN 'no_cart'
         WHEN e.cart IS NULL THEN 'bad_json'
         WHEN json_array_length(e.cart) = 0 THEN 'empty_cart'
         WHEN NOT coalesce(f.any_opts, false) THEN 'no_options'
         WHEN NOT coalesce(f.any_good, false) THEN 'no_product' END AS reason
  FROM e LEFT JOIN flags f ON e._id = f._id
)
SELECT DISTINCT event_id, order_id, store_id, reason FROM r WHERE reason IS NOT NULL
