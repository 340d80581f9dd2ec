-- uses: encoded_features
SELECT customer_id, window_id, month_flags FROM encoded_features
