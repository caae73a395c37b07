-- uses: stg_ip_location
-- Distinct places with a country code, keyed by code, region, city, name.
SELECT row_number() OVER (ORDER BY country_code NULLS FIRST, region_name NULLS FIRST, city_name NULLS FIRST,
    country_name NULLS FIRST)::BIGINT AS location_key, country_code, country_name, region_name, city_name
FROM (SELECT DISTINCT country_code, country_name, region_name, city_name FROM stg_ip_location WHERE country_code IS NOT NULL)
