-- uses: model_metrics
WITH classes AS (
    SELECT model_name, class::VARCHAR AS entry,
           coalesce(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (outcome = class) AS support
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM scored_cases)
    WHERE class IN (outcome, predicted)
    GROUP BY model_name, class
), entries AS (
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
           weighted_avg(f1_score, support), sum(support)::BIGINT
    FROM classes GROUP BY model_name
)
SELECT entries.*, accuracy FROM entries JOIN model_metrics USING (model_name)
