-- uses: source_lines=csv_ingest, clean_transactions
SELECT coalesce(strftime(invoice_date, '%Y%m'), 'unknown') AS invoice_month, count(*) AS line_count,
       count(DISTINCT file_name) AS file_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_price), 0)::DECIMAL(28, 4) AS amount
FROM clean_transactions GROUP BY ALL
