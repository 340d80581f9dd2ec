-- uses: clean_transactions
SELECT coalesce(strftime(min(invoice_date), '%Y%m'), 'unknown') AS data_start,
       coalesce(strftime(max(invoice_date), '%Y%m'), 'unknown') AS data_end
FROM clean_transactions
