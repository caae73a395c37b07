-- uses: explode_cart_lines
-- Each distinct raw currency symbol with its trimmed form, name and line count.
WITH c AS (
  SELECT currency AS currency_raw, count(*)::BIGINT AS line_count FROM explode_cart_lines GROUP BY currency
), t AS (
  SELECT *, nullif(regexp_replace(currency_raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') AS currency
  FROM c
)
SELECT currency_raw, currency, coalesce(m.currency_name, 'Unknown') AS currency_name, line_count
FROM t LEFT JOIN (VALUES
  ('€', 'Euro'), ('£', 'British Pound'), ('$', 'US Dollar'), ('kr', 'Scandinavian Krone'),
  ('CHF', 'Swiss Franc'), ('AU $', 'Australian Dollar'), ('CAD $', 'Canadian Dollar'), ('Kč', 'Czech Koruna'),
  ('Ft', 'Hungarian Forint'), ('zł', 'Polish Zloty'), ('MXN $', 'Mexican Peso'), ('SGD $', 'Singapore Dollar'),
  ('CLP', 'Chilean Peso'), ('лв.', 'Bulgarian Lev'), ('kn', 'Croatian Kuna'), ('NZD $', 'New Zealand Dollar'),
  ('₺', 'Turkish Lira'), ('COP $', 'Colombian Peso'), ('PEN S/.', 'Peruvian Sol'), ('₱', 'Philippine Peso'),
  (' din.', 'Serbian Dinar'), ('HKD $', 'Hong Kong Dollar'), ('₫', 'Vietnamese Dong'), ('GTQ Q', 'Guatemalan Quetzal'),
  ('Lei', 'Romanian Leu'), ('CRC ₡', 'Costa Rican Colon'), ('USD $', 'US Dollar'), ('￥', 'Japanese Yen'),
  ('₹', 'Indian Rupee'), ('UYU', 'Uruguayan Peso'), ('₲', 'Paraguayan Guarani'), ('DOP $', 'Dominican Peso'),
  ('BOB Bs', 'Bolivian Boliviano'), ('R$', 'Brazilian Real')
) AS m(symbol, currency_name) ON m.symbol = t.currency
