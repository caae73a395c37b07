-- uses: _stores_keyed
-- Store dimension without the checkout URL.
SELECT store_key, store_id, store_domain, store_country FROM _stores_keyed
