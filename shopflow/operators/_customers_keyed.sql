-- uses: stg_checkout_lines, stg_ip_location
-- Distinct device, IP and e-mail of checkouts with each staged place of the IP, keyed in device order.
SELECT row_number() OVER (ORDER BY v.device_id NULLS FIRST, v.ip NULLS FIRST, v.email_address NULLS FIRST,
    l.country_code NULLS FIRST, l.country_name NULLS FIRST, l.region_name NULLS FIRST, l.city_name NULLS FIRST)::BIGINT AS customer_key,
  v.device_id, v.ip, v.email_address, l.country_code, l.country_name, l.region_name, l.city_name
FROM (SELECT DISTINCT device_id, ip, email_address FROM stg_checkout_lines WHERE device_id IS NOT NULL) v
LEFT JOIN stg_ip_location l ON v.ip = l.ip
