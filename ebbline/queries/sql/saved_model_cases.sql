-- uses: batch_score
SELECT model_name, window_id AS period, score, churn AS outcome
FROM batch_score
QUALIFY window_id = max(window_id) OVER ()
