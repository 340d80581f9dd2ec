-- uses: daily_rollup, calendars=month_end_calendar, batch_score
WITH label_periods AS (
    SELECT window_id, obs_end AS as_of, (obs_end + 1 + INTERVAL 3 MONTH)::DATE - 1 AS label_end FROM calendars
), future AS (
    SELECT customer_id, window_id, sum(total_value) AS spent
    FROM daily_rollup JOIN label_periods ON invoice_date > as_of AND invoice_date <= label_end
    WHERE items_net > 0
    GROUP BY ALL
)
SELECT as_of, model_name, customer_id, total_value_obs, score, prediction,
       CASE WHEN label_end <= (SELECT max(invoice_date) FROM daily_rollup)
            THEN (spent IS NULL OR spent <= 0.2 * total_value_obs)::INT END AS churn
FROM batch_score
JOIN churn_labels USING (customer_id, window_id)
JOIN label_periods USING (window_id)
LEFT JOIN future USING (customer_id, window_id)
