-- uses: clean_transactions=ready_lines, clipped_cells
SELECT * FROM clipped_cells
