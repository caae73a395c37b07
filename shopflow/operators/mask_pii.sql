-- uses: stg_checkout_lines
-- Staged lines with IP and e-mail hashed.
SELECT event_id, product_id, device_id, md5(ip) AS ip_hashed, md5(coalesce(email_address, '')) AS email_hashed,
  email_address IS NOT NULL AS has_email
FROM stg_checkout_lines
