-- uses: buyer_measures
SELECT customer_id, window_id, total_products_buys, value_buys, invoices_buy FROM buyer_measures
