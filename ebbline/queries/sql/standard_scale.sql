-- uses: scaler_statistics
SELECT customer_id, window_id, feature, coalesce((value - center) / spread, 0) AS scaled_value
FROM input_cells JOIN scaler_statistics USING (element_no)
