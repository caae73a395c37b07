-- uses: _cart_options
-- Equal cart lines of an event merged; alloy and diamond options pivoted.
SELECT event_id, product_id, order_qty, price_raw, currency,
  max(CASE WHEN option_label = 'alloy' THEN value_label END) AS alloy_name,
  max(CASE WHEN option_label = 'alloy' THEN value_id END) AS alloy_id,
  max(CASE WHEN option_label = 'diamond' THEN value_label END) AS stone_name,
  max(CASE WHEN option_label = 'diamond' THEN value_id END) AS stone_id
FROM _cart_options WHERE has_options
GROUP BY ALL
