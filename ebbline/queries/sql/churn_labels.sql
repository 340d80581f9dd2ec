-- uses: observed_customers
SELECT customer_id, window_id, total_value_obs, value_churn, came_back, churn
FROM observed_customers
WHERE items_buy > 0
