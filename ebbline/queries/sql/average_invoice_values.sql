-- uses: buyer_measures
SELECT customer_id, window_id, avg_invoice_buy, avg_invoice_return FROM buyer_measures
