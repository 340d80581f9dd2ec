-- uses: term_contributions
SELECT model_name, customer_id, window_id,
       1 / (1 + exp(-coalesce(sum(contribution ORDER BY feature), 0))) AS score, (score > 0.5)::INT AS prediction, churn
FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_terms)) AS model_name FROM churn_labels)
LEFT JOIN term_contributions USING (model_name, customer_id, window_id)
GROUP BY model_name, customer_id, window_id, churn
