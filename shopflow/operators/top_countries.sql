-- The ten country names with the most rows; ties by name, null last.
SELECT row_number() OVER (ORDER BY ip_count DESC, country_name ASC NULLS LAST)::BIGINT AS rank, country_name, ip_count
FROM (SELECT country_name, count(*)::BIGINT AS ip_count FROM ip_location GROUP BY country_name)
ORDER BY ip_count DESC, country_name ASC NULLS LAST
LIMIT 10
