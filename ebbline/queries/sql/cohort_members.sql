-- uses: churn_labels
SELECT members.customer_id, cohort_window, calendars.window_id, churn, total_value_obs
FROM (SELECT customer_id, min(window_id) AS cohort_window FROM churn_labels GROUP BY ALL) members
JOIN calendars ON calendars.window_id >= cohort_window
LEFT JOIN churn_labels l ON l.customer_id = members.customer_id AND l.window_id = calendars.window_id
