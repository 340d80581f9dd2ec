-- uses: usable_scores
SELECT model_name, scored_at::DATE AS period, score, outcome FROM usable_scores WHERE scored_at IS NOT NULL
