-- uses: standardize_products
-- Product dimension keyed in product id string order, then the other columns.
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, sku NULLS FIRST,
    category_name NULLS FIRST, product_type NULLS FIRST, base_price NULLS FIRST, min_price NULLS FIRST,
    max_price NULLS FIRST, collection_name NULLS FIRST, gender NULLS FIRST, store_code NULLS FIRST,
    gold_weight NULLS FIRST, attribute_set NULLS FIRST)::BIGINT AS product_key, *
FROM standardize_products
