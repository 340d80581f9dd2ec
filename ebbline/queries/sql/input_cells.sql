-- uses: model_elements
SELECT customer_id, window_id, element_no, name, if(category IS NULL, clipped, (clipped = category)::DOUBLE) AS value
FROM clipped_cells JOIN model_elements USING (feature)
