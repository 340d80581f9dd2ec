-- uses: observed_days
SELECT window_id, customer_id, invoice_date, country, items_net, total_value FROM observed_days
