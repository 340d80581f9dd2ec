SELECT 3 AS obs_months, 3 AS label_months, (year(as_of) * 100 + month(as_of))::INT AS window_id,
       (as_of + 1 - INTERVAL 3 MONTH)::DATE AS obs_ini, as_of AS obs_end,
       NULL::DATE AS churn_ini, NULL::DATE AS churn_end
FROM (
    SELECT min(invoice_date) AS earliest,
           unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM daily_rollup
)
WHERE as_of = last_day(as_of) AND obs_ini >= earliest
