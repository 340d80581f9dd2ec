-- uses: buyer_measures
SELECT customer_id, window_id, first_date, label_anchor, customer_longevity FROM buyer_measures
