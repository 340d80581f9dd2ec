-- uses: churn_labels, window_anchor_join
WITH gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id, window_id ORDER BY invoice_date) AS gap
    FROM (SELECT DISTINCT customer_id, window_id, invoice_date FROM observed_days)
), spans AS (
    SELECT customer_id, window_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
           count(*)::INT AS active_days, floor(avg(gap)) AS mean_gap
    FROM gaps GROUP BY ALL
)
SELECT customer_id, window_id, first_date, last_date, active_days,
       (obs_anchor - last_date)::INT AS recency_days,
       (label_anchor - first_date)::INT AS customer_longevity,
       coalesce(mean_gap, obs_anchor - last_date)::INT AS avg_days_between_purchases
FROM spans JOIN churn_labels USING (customer_id, window_id) JOIN window_anchor_join USING (window_id)
