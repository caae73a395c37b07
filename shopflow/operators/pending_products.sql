-- uses: build_product_catalog
-- Catalogue products with no fetched page, whatever the fetch outcome.
SELECT c.product_id, c.ip, c.url FROM build_product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM fetched_pages p WHERE p.product_id = c.product_id)
