-- Distinct event IPs located in the IPv4 ranges (plain range join).
WITH c AS (
  SELECT DISTINCT ip FROM raw_events WHERE ip IS NOT NULL
), v AS (
  SELECT ip,
    CASE WHEN regexp_matches(ip, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})){3}\z')
         THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
              + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
  FROM c
)
SELECT v.ip, r.country_code, r.country_name, r.region, r.city
FROM v JOIN ip_ranges r ON v.n BETWEEN r.ip_from AND r.ip_to
