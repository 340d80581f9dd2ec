SELECT * FROM invoice_lines WHERE try_cast(trunc(customer_id) AS BIGINT) IS NOT NULL
