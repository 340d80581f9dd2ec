-- uses: standard_scale
SELECT customer_id, window_id, split_name, list(scaled_value ORDER BY element_no) AS features, churn
FROM standard_scale JOIN scaler_statistics USING (feature) JOIN temporal_split USING (customer_id, window_id)
GROUP BY ALL
