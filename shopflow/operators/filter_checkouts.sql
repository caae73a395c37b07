-- Checkout-success events that carry a cart, unchanged.
SELECT * FROM raw_events
WHERE collection = 'checkout_success' AND cart_products IS NOT NULL
