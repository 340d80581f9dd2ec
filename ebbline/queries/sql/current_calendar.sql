SELECT 3 AS obs_months, 0 AS label_months, 1 AS window_id,
       (max(invoice_date) + 1 - INTERVAL 3 MONTH)::DATE AS obs_ini, max(invoice_date) AS obs_end,
       NULL::DATE AS churn_ini, NULL::DATE AS churn_end
FROM daily_rollup
