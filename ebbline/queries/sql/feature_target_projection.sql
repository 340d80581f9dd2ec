-- uses: winsorize_features
SELECT * EXCLUDE (customer_id, window_id) FROM winsorize_features
