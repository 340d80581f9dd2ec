-- uses: observed_customers
SELECT customer_id, window_id, came_back FROM observed_customers
