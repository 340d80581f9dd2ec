-- uses: buyer_measures
SELECT customer_id, window_id, last_date, obs_anchor, recency_days FROM buyer_measures
