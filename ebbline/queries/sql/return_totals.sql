-- uses: buyer_measures
SELECT customer_id, window_id, value_return, invoices_return FROM buyer_measures
