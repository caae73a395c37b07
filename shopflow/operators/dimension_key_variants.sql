-- uses: dim_customer, dim_store, stg_ip_location, dim_product
-- Natural keys with several dimension rows.
WITH k AS (
  SELECT 'customer' AS dimension, device_id AS key FROM dim_customer
  UNION ALL SELECT 'store', store_id FROM dim_store
  UNION ALL SELECT 'ip_place', ip FROM stg_ip_location
  UNION ALL SELECT 'product', product_id FROM dim_product
), n AS (
  SELECT dimension, key, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY ALL
)
SELECT d.dimension, count(n.key)::BIGINT AS keys, count(*) FILTER (WHERE n.n > 1)::BIGINT AS keys_with_variants,
  coalesce(max(n.n), 0)::BIGINT AS max_variants
FROM (VALUES ('customer'), ('store'), ('ip_place'), ('product')) d(dimension) LEFT JOIN n ON d.dimension = n.dimension
GROUP BY d.dimension
