-- Product-event columns of the seven product event types.
SELECT collection, product_id, viewing_product_id, current_url, referrer_url, ip
FROM raw_events
WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                     'add_to_cart_action', 'product_detail_recommendation_visible',
                     'product_detail_recommendation_noticed', 'product_view_all_recommend_clicked')
