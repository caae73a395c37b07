-- Domain suffix and store country of every distinct page URL.
WITH u AS (
  SELECT current_url, count(*)::BIGINT AS url_count,
    nullif(regexp_extract(current_url, 'www\.shop\.([a-z.]+)/', 1), '') AS store_domain
  FROM raw_events WHERE current_url IS NOT NULL GROUP BY current_url
)
SELECT current_url, store_domain,
  coalesce(CASE store_domain WHEN 'com' THEN 'United States' WHEN 'de' THEN 'Germany'
    WHEN 'co.uk' THEN 'United Kingdom' WHEN 'fr' THEN 'France' WHEN 'it' THEN 'Italy' WHEN 'es' THEN 'Spain'
    WHEN 'nl' THEN 'Netherlands' WHEN 'at' THEN 'Austria' WHEN 'ch' THEN 'Switzerland'
    WHEN 'com.au' THEN 'Australia' WHEN 'ca' THEN 'Canada' END, store_domain) AS store_country,
  url_count
FROM u
