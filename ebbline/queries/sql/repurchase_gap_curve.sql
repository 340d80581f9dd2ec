-- uses: daily_rollup
WITH spells AS (
    SELECT invoice_date, lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS next_date
    FROM (SELECT DISTINCT customer_id, invoice_date FROM daily_rollup WHERE items_net > 0)
), lengths AS (
    SELECT (coalesce(next_date, (SELECT max(invoice_date) FROM daily_rollup)) - invoice_date)::INT AS gap_days,
           count(next_date) AS repurchases, count(*) - count(next_date) AS still_open
    FROM spells GROUP BY 1
), risks AS (
    SELECT *, (sum(repurchases + still_open) OVER (ORDER BY gap_days DESC))::BIGINT AS at_risk FROM lengths
)
SELECT *, product(1 - repurchases / at_risk) OVER (ORDER BY gap_days) AS not_back_share FROM risks
