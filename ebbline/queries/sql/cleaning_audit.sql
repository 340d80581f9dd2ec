-- uses: daily_rollup
WITH fates AS (
    SELECT l.*, coalesce(strftime(l.invoice_date, '%Y%m'), 'unknown') AS invoice_month,
           CASE
               WHEN try_cast(trunc(l.customer_id) AS BIGINT) IS NULL THEN 'no_customer'
               WHEN description IN ('Manual', 'Discount', 'This is a test product.') THEN 'excluded_description'
               WHEN l.invoice_date IS NULL OR l.country IS NULL THEN 'missing_key'
               WHEN d.customer_id IS NULL THEN 'zero_net_day'
               ELSE 'kept'
           END AS fate
    FROM invoice_lines l
    LEFT JOIN daily_rollup d ON d.customer_id = try_cast(trunc(l.customer_id) AS BIGINT)::VARCHAR
        AND d.invoice_date = l.invoice_date::DATE AND d.country = l.country
)
SELECT invoice_month, fate, count(*) AS line_count, count(*) - count(DISTINCT fates) AS repeated_lines,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_price), 0)::DECIMAL(28, 4) AS amount
FROM fates GROUP BY 1, 2
