-- uses: buyer_measures
SELECT customer_id, window_id, active_days, avg_days_between_purchases FROM buyer_measures
