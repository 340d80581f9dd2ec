-- uses: observed_customers
SELECT customer_id, window_id, value_churn FROM observed_customers
