-- uses: clean_transactions
SELECT customer_id, invoice_date AS last_purchase, (invoice_date + INTERVAL 3 MONTH)::DATE AS due_date,
       lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS came_back_on
FROM (SELECT DISTINCT customer_id, invoice_date FROM clean_transactions WHERE quantity > 0 AND invoice_date IS NOT NULL)
QUALIFY coalesce(came_back_on, max(invoice_date) OVER ()) > due_date
