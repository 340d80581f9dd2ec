-- uses: window_lengths, daily_rollup
WITH RECURSIVE starts AS (
    SELECT obs_months, label_months, 1 AS window_id, (SELECT min(invoice_date) FROM daily_rollup) AS obs_ini
    FROM window_lengths
    UNION ALL
    SELECT obs_months, label_months, window_id + 1, (obs_ini + to_months(obs_months))::DATE
    FROM starts
    WHERE obs_ini <= (SELECT max(invoice_date) FROM daily_rollup)
), periods AS (
    SELECT *,
           (obs_ini + to_months(obs_months))::DATE AS churn_ini,
           churn_ini - 1 AS obs_end,
           (churn_ini + to_months(label_months))::DATE - 1 AS churn_end
    FROM starts
)
SELECT * FROM periods WHERE churn_end <= (SELECT max(invoice_date) FROM daily_rollup)
