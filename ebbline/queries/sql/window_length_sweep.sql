-- uses: window_lengths=swept_window_lengths, observed_customers
SELECT obs_months, label_months, window_id, obs_ini, churn_end,
       count(churn) AS customers, count(*) FILTER (churn = 1) AS churned, avg(churn) AS churn_rate
FROM calendars
LEFT JOIN (SELECT * FROM observed_customers WHERE items_buy > 0) USING (obs_months, label_months, window_id)
GROUP BY ALL
