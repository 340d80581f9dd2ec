-- uses: other_shop=ready_clipped_cells, scaler_statistics
SELECT customer_id, window_id,
       list(coalesce((if(category IS NULL, clipped, (clipped = category)::DOUBLE) - center) / spread, 0)
            ORDER BY element_no) AS features,
       churn
FROM other_shop JOIN model_elements USING (feature) JOIN scaler_statistics USING (element_no)
GROUP BY ALL
