-- uses: usable_scores
WITH placed AS (
    SELECT *, nullif(avg(outcome) OVER model, 0) AS overall_rate, nullif(sum(outcome) OVER model, 0) AS all_churners,
           (1 + 10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model)::INT AS decile
    FROM usable_scores WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile, count(*) AS cases, sum(outcome)::BIGINT AS churners, avg(score) AS mean_score,
       avg(outcome) AS churn_rate, avg(outcome) / max(overall_rate) AS lift,
       sum(sum(outcome)) OVER (PARTITION BY model_name ORDER BY decile) / max(all_churners) AS captured_share
FROM placed GROUP BY 1, 2
