-- uses: tukey_fences
SELECT feature_cells.*, if(value IS NULL, NULL, least(greatest(value, lower_fence), upper_fence)) AS clipped
FROM feature_cells JOIN tukey_fences USING (window_id, feature)
