-- uses: grouped_days
SELECT customer_id, invoice_date, country, value_buy, value_return, total_value FROM grouped_days
