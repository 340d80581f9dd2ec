-- uses: usable_scores
SELECT model_name, 0 AS period, score, outcome FROM usable_scores
