-- uses: stg_checkout_lines
-- Store and checkout URL pairs keyed in store id order, with domain and country.
WITH s AS (
  SELECT store_id, current_url,
    nullif(regexp_extract(current_url, 'www\.shop\.([a-z.]+)/', 1), '') AS store_domain
  FROM (SELECT DISTINCT store_id, current_url FROM stg_checkout_lines WHERE store_id IS NOT NULL)
)
SELECT row_number() OVER (ORDER BY store_id NULLS FIRST, current_url NULLS FIRST)::BIGINT AS store_key,
  store_id, current_url, store_domain,
  coalesce(CASE store_domain WHEN 'com' THEN 'United States' WHEN 'de' THEN 'Germany'
    WHEN 'co.uk' THEN 'United Kingdom' WHEN 'fr' THEN 'France' WHEN 'it' THEN 'Italy' WHEN 'es' THEN 'Spain'
    WHEN 'nl' THEN 'Netherlands' WHEN 'at' THEN 'Austria' WHEN 'ch' THEN 'Switzerland'
    WHEN 'com.au' THEN 'Australia' WHEN 'ca' THEN 'Canada' END, store_domain) AS store_country
FROM s
