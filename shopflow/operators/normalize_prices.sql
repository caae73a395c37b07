-- uses: explode_cart_lines
-- Each distinct raw price with its number by the first-match rules.
WITH p AS (
  SELECT price_raw, count(*)::BIGINT AS line_count FROM explode_cart_lines GROUP BY price_raw
), t AS (
  SELECT *, CASE WHEN contains(price_raw, '''') THEN replace(price_raw, '''', '')
         WHEN regexp_matches(price_raw, '[0-9],[0-9]{2}\z') THEN replace(replace(price_raw, '.', ''), ',', '.')
         WHEN regexp_matches(price_raw, '[0-9]\.[0-9]{2}\z') THEN replace(price_raw, ',', '') END AS price_text
  FROM p
)
SELECT price_raw,
  CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z') THEN CAST(price_text AS DOUBLE) END AS sales_amount,
  line_count
FROM t
