-- uses: churn_labels
WITH measured AS (
    SELECT customer_id, window_id, obs_end,
           count(DISTINCT stock_code) FILTER (quantity > 0) AS products_bought,
           count(DISTINCT stock_code) FILTER (quantity < 0) AS products_returned,
           (sum(quantity) FILTER (quantity > 0))::BIGINT AS units_bought,
           coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
           units_returned / units_bought AS unit_return_rate,
           (obs_end - max(invoice_date))::INT AS days_since_last
    FROM clean_transactions JOIN observed_days USING (customer_id, invoice_date, country)
    GROUP BY 1, 2, 3
), first_days AS (
    SELECT customer_id, min(invoice_date) AS first_day FROM daily_rollup GROUP BY ALL
)
SELECT measured.* EXCLUDE (obs_end), (obs_end - first_day)::INT AS tenure_days, churn
FROM measured JOIN churn_labels USING (customer_id, window_id) JOIN first_days USING (customer_id)
