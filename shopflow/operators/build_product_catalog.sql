-- One row per product: ip and url of its first sighting by priority, time, event id.
WITH p AS (
  SELECT *, CASE collection
      WHEN 'view_product_detail' THEN 1 WHEN 'select_product_option' THEN 2
      WHEN 'select_product_option_quality' THEN 3 WHEN 'add_to_cart_action' THEN 4
      WHEN 'product_detail_recommendation_visible' THEN 5 WHEN 'product_detail_recommendation_noticed' THEN 6
      WHEN 'product_view_all_recommend_clicked' THEN 7 END AS priority
  FROM raw_events
), c AS (
  SELECT priority,
    CASE WHEN priority = 7 THEN viewing_product_id
         WHEN product_id IS NOT NULL AND product_id <> '' THEN product_id ELSE viewing_product_id END AS product_id,
    ip, CASE WHEN priority = 7 THEN referrer_url ELSE current_url END AS url, time_stamp, _id AS event_id
  FROM p WHERE priority IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY priority, time_stamp, event_id, ip, url) AS rn
  FROM c WHERE product_id IS NOT NULL AND product_id <> '' AND url IS NOT NULL AND url <> ''
)
SELECT product_id, ip, url FROM k WHERE rn = 1
