-- uses: buyer_measures
SELECT customer_id, window_id, total_products, total_value_obs FROM buyer_measures
