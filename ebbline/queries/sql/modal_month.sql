-- uses: buyer_measures
SELECT customer_id, window_id, month_frecuency FROM buyer_measures
