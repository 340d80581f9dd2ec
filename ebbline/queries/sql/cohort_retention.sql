-- uses: cohort_members
SELECT cohort_window, window_id, count(*) AS cohort_size, count(churn) AS active_customers,
       count(*) FILTER (churn = 1) AS churned, count(churn) / count(*) AS retention,
       coalesce(sum(total_value_obs), 0) AS observed_value
FROM cohort_members GROUP BY ALL
