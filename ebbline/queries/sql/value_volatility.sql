-- uses: buyer_measures
SELECT customer_id, window_id, total_value_std FROM buyer_measures
