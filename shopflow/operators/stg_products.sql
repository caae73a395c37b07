-- Twelve scalar fields of each crawled payload with a product id.
WITH p AS (
  SELECT product_id, CASE WHEN json_type(try_cast(react_data AS JSON)) = 'OBJECT' THEN try_cast(react_data AS JSON) END AS j
  FROM product_payloads WHERE product_id IS NOT NULL
), f AS (
  SELECT product_id,
    CASE WHEN json_type(j, '$.name') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.name') END AS product_name,
    CASE WHEN json_type(j, '$.sku') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.sku') END AS sku,
    CASE WHEN json_type(j, '$.category_name') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.category_name') END AS category_name,
    CASE WHEN json_type(j, '$.product_type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.product_type') END AS product_type,
    CASE WHEN json_type(j, '$.price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.price') END AS price_t,
    CASE WHEN json_type(j, '$.min_price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.min_price') END AS min_t,
    CASE WHEN json_type(j, '$.max_price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.max_price') END AS max_t,
    CASE WHEN json_type(j, '$.collection') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.collection') END AS collection_name,
    CASE WHEN json_type(j, '$.gender') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.gender') END AS gender,
    CASE WHEN json_type(j, '$.store_code') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.store_code') END AS store_code,
    CASE WHEN json_type(j, '$.gold_weight') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.gold_weight') END AS gold_weight,
    CASE WHEN json_type(j, '$.attribute_set') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(j, '$.attribute_set') END AS attribute_set
  FROM p
)
SELECT product_id, product_name, sku, category_name, product_type,
  CASE WHEN regexp_matches(price_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(price_t AS DOUBLE) END AS base_price,
  CASE WHEN regexp_matches(min_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(min_t AS DOUBLE) END AS min_price,
  CASE WHEN regexp_matches(max_t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(max_t AS DOUBLE) END AS max_price,
  collection_name, gender, store_code, gold_weight, attribute_set
FROM f
