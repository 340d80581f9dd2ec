-- uses: grouped_days
SELECT customer_id, invoice_date, country, unique_products_buy, unique_products_return FROM grouped_days
