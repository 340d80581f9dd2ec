-- uses: clean_transactions
WITH signals AS (
    SELECT *,
           if(invoice_no IS NULL, 'missing', if(invoice_no LIKE 'C%', 'return', 'sale')) AS prefix_signal,
           coalesce(['return', 'zero', 'sale'][sign(quantity) + 2], 'missing') AS quantity_signal,
           coalesce(['return', 'zero', 'sale'][sign(total_price) + 2], 'missing') AS value_signal,
           if(is_cancelled IS NULL, 'missing', if(is_cancelled, 'return', 'sale')) AS flag_signal
    FROM clean_transactions
)
SELECT prefix_signal, quantity_signal, value_signal, flag_signal,
       count(*) AS line_count, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_price), 0)::DECIMAL(28, 4) AS amount,
       list_has_all([prefix_signal, quantity_signal, value_signal, flag_signal], ['return', 'sale']) AS disagrees
FROM signals GROUP BY 1, 2, 3, 4
