SELECT model_name, scored_at::DATE AS run_date, count(*) AS logged,
       count(*) FILTER (NOT is_valid) AS invalid_scores,
       count(*) FILTER (is_valid AND coalesce(outcome, -1) NOT IN (0, 1)) AS unlabelled,
       count(*) FILTER (is_valid AND outcome = 0 AND score <= 0.5) AS true_negatives,
       count(*) FILTER (is_valid AND outcome = 0 AND score > 0.5) AS false_positives,
       count(*) FILTER (is_valid AND outcome = 1 AND score <= 0.5) AS false_negatives,
       count(*) FILTER (is_valid AND outcome = 1 AND score > 0.5) AS true_positives,
       avg(score) FILTER (is_valid) AS mean_score,
       avg((score > 0.5)::INT) FILTER (is_valid) AS flagged_share
FROM (SELECT *, coalesce(score BETWEEN 0 AND 1 AND NOT isnan(score), false) AS is_valid FROM score_log)
WHERE model_name IS NOT NULL AND scored_at IS NOT NULL
GROUP BY ALL
