-- uses: buyer_measures
SELECT customer_id, window_id, products_unique_buys, total_products_return, products_unique_return FROM buyer_measures
