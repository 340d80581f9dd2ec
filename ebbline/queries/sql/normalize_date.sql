SELECT * REPLACE (invoice_date::DATE AS invoice_date) FROM invoice_lines
