-- uses: daily_rollup
SELECT customer_id, invoice_date, country, items_net, total_value FROM daily_rollup
