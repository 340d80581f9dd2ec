-- uses: usable_scores
SELECT model_name, window_id AS period, score, outcome FROM usable_scores WHERE window_id IS NOT NULL
