-- uses: clean_transactions
SELECT *, invoice_no LIKE 'C%' AS is_cancellation FROM clean_transactions
