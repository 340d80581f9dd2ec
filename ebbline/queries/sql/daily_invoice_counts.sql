-- uses: grouped_days
SELECT customer_id, invoice_date, country, invoices, invoices_canceled FROM grouped_days
