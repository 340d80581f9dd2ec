-- uses: scored_cases
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, period ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, period, score) - 1) / 2 AS mid_rank
    FROM scored_cases
), counts AS (
    SELECT model_name, period, count(*) AS cases,
           count(*) FILTER (outcome = 1) AS positives,
           count(*) FILTER (outcome = 0) AS negatives,
           count(*) FILTER (outcome = 0 AND score <= 0.5) AS true_negatives,
           count(*) FILTER (outcome = 0 AND score > 0.5) AS false_positives,
           count(*) FILTER (outcome = 1 AND score <= 0.5) AS false_negatives,
           count(*) FILTER (outcome = 1 AND score > 0.5) AS true_positives,
           sum(mid_rank * outcome) AS rank_sum
    FROM ranked GROUP BY ALL
)
SELECT *,
       (true_negatives + true_positives) / cases AS accuracy,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_score,
       coalesce(true_positives / nullif(positives, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM counts
