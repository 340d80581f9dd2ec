-- uses: daily_rollup, calendars=current_calendar, batch_score
SELECT model_name, customer_id, obs_end AS as_of, total_value_obs, score, prediction
FROM batch_score JOIN churn_labels USING (customer_id, window_id) JOIN calendars USING (window_id)
