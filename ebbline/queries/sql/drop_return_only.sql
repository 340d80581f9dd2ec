-- uses: buyer_measures
SELECT customer_id, window_id, total_products_buys FROM buyer_measures
