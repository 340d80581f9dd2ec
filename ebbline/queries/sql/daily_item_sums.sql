-- uses: grouped_days
SELECT customer_id, invoice_date, country, items_buy, items_return, items_net FROM grouped_days
