-- uses: input_cells
SELECT customer_id, window_id, list(value ORDER BY element_no) AS features FROM input_cells GROUP BY ALL
