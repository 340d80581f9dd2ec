-- uses: stream_clean_lines
SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(DISTINCT invoice_date) AS active_days, count(*) AS line_count,
       count(DISTINCT invoice_no) FILTER (invoice_no NOT LIKE 'C%') AS invoices,
       count(DISTINCT invoice_no) FILTER (invoice_no LIKE 'C%') AS invoices_canceled,
       coalesce(sum(total_price) FILTER (total_price > 0), 0)::DECIMAL(28, 4) AS value_buy,
       coalesce(sum(total_price) FILTER (total_price < 0), 0)::DECIMAL(28, 4) AS value_return
FROM stream_clean_lines WHERE invoice_date IS NOT NULL GROUP BY ALL
