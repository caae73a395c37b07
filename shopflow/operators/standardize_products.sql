-- uses: stg_products
-- Distinct staged products with the shop's standards applied.
SELECT product_id, product_name, sku, coalesce(category_name, 'Unknown') AS category_name,
  CASE WHEN product_type IN ('-1', '--_select_--') THEN 'Unknown' ELSE product_type END AS product_type,
  base_price, min_price, max_price, collection_name,
  CASE lower(gender) WHEN 'women' THEN 'Women' WHEN 'men' THEN 'Men' ELSE 'Unisex' END AS gender,
  store_code,
  CASE WHEN regexp_matches(gold_weight, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(gold_weight AS DOUBLE) END AS gold_weight,
  attribute_set
FROM (SELECT DISTINCT * FROM stg_products)
