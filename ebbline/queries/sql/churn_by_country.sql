-- uses: churn_labels
WITH homes AS (
    SELECT customer_id, window_id, country
    FROM observed_days
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, window_id ORDER BY sum(value_buy) DESC, country) = 1
)
SELECT window_id, country, count(*) AS customers, sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate,
       sum(total_value_obs) AS observed_value, coalesce(sum(total_value_obs) FILTER (churn = 1), 0) AS churned_value
FROM churn_labels JOIN homes USING (customer_id, window_id)
GROUP BY ALL
