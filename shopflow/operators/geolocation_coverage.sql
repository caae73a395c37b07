-- uses: geolocate_event_ips, distinct_ips
-- One-row summary of a geolocation run.
SELECT total_ips, located_ips, total_ips - located_ips AS error_ips,
  CASE WHEN total_ips > 0 THEN located_ips * 100.0 / total_ips END AS coverage_pct
FROM (SELECT (SELECT count(*) FROM distinct_ips)::BIGINT AS total_ips,
             (SELECT count(*) FROM geolocate_event_ips)::BIGINT AS located_ips)
