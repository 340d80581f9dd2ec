-- uses: churn_labels
SELECT window_id, threshold, count(*) AS customers, count(*) FILTER (NOT came_back) AS absent,
       count(*) FILTER (came_back AND value_churn <= threshold * total_value_obs) AS under_threshold,
       (absent + under_threshold) / customers AS churn_rate
FROM (SELECT *, (unnest(range(11)) * 0.1)::DECIMAL(2, 1) AS threshold FROM churn_labels)
GROUP BY 1, 2
