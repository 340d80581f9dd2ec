-- uses: observed_days, label_days
WITH observed AS (
    SELECT obs_months, label_months, customer_id, window_id,
           sum(items_buy) AS items_buy, sum(total_value) AS total_value_obs
    FROM observed_days GROUP BY ALL
), future AS (
    SELECT obs_months, label_months, customer_id, window_id, sum(total_value) AS spent FROM label_days GROUP BY ALL
)
SELECT observed.*,
       coalesce(spent, 0) AS value_churn,
       spent IS NOT NULL AS came_back,
       (spent IS NULL OR spent <= 0.2 * total_value_obs)::INT AS churn
FROM observed LEFT JOIN future USING (obs_months, label_months, customer_id, window_id)
