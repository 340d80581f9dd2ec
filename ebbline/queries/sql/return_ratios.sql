-- uses: buyer_measures
SELECT customer_id, window_id, return_rate, return_value_rate FROM buyer_measures
