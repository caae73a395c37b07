-- uses: _customers_keyed
-- Customer dimension with IP and e-mail hashed.
SELECT customer_key, device_id, md5(ip) AS ip_hashed, md5(coalesce(email_address, '')) AS email_hashed,
  email_address IS NOT NULL AS has_email, country_code, country_name, region_name, city_name
FROM _customers_keyed
