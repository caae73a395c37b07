-- uses: build_product_catalog
-- How many catalogue products get a name from their URL's last path segment.
WITH seg AS (
  SELECT product_id,
    regexp_replace(regexp_replace(replace(replace(split_part(split_part(regexp_extract(
      regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.\-]*:', ''), '^//[^/?#]*', ''), '^[^?#]*', 0),
      '/', -1), ';', 1), '.html', ''), '.htm', ''), '-', ' ', 'g'),
      '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS s
  FROM build_product_catalog
), n AS (
  SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE length(s) > 3)::BIGINT AS named FROM seg
)
SELECT total, named, total - named AS unnamed,
  CASE WHEN total > 0 THEN CAST(round(CAST(named AS DECIMAL(38, 10)) * 100 / total, 1) AS DOUBLE) END AS named_pct,
  CASE WHEN total > 0 THEN CAST(round(CAST(total - named AS DECIMAL(38, 10)) * 100 / total, 1) AS DOUBLE) END AS unnamed_pct
FROM n
