-- uses: geolocation_coverage, build_product_catalog, name_coverage
-- Headline metrics of the enrichment run against the default targets (tolerance 0.1).
WITH m AS (
  SELECT 'total_events' AS check_name, (SELECT count(*) FROM raw_events)::DOUBLE AS actual
  UNION ALL SELECT 'unique_ips', (SELECT total_ips FROM geolocation_coverage)::DOUBLE
  UNION ALL SELECT 'unique_products', (SELECT count(*) FROM build_product_catalog)::DOUBLE
  UNION ALL SELECT 'name_coverage', (SELECT named_pct FROM name_coverage)::DOUBLE
  UNION ALL SELECT 'ip_errors', (SELECT error_ips FROM geolocation_coverage)::DOUBLE
), r AS (
  SELECT * FROM (VALUES ('total_events', 'about', 41000000.0), ('unique_ips', 'about', 3200000.0),
    ('unique_products', 'above', 7000.0), ('name_coverage', 'above', 90.0), ('ip_errors', 'equal', 0.0))
    AS t(check_name, kind, target)
)
SELECT r.check_name, r.kind, CAST(r.target AS DOUBLE) AS target, m.actual,
  CASE WHEN CASE r.kind WHEN 'about' THEN abs(m.actual - r.target) <= 0.1 * r.target
                        WHEN 'above' THEN m.actual > r.target ELSE m.actual = r.target END
       THEN 'PASS' ELSE 'FAIL' END AS status
FROM r LEFT JOIN m ON r.check_name = m.check_name
