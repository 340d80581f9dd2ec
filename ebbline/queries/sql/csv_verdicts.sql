WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"\r\n]|"")*"|[^",\r\n]*),)+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM invoice_exports
), headers AS (
    SELECT file_name, fields AS names, [list_position(fields, name) FOR name IN needed] AS positions
    FROM (SELECT *, ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID',
                     'Country', 'IsCancelled', 'TotalPrice'] AS needed FROM split WHERE line_no = 1)
    WHERE list_sort([name FOR name IN fields IF name IN needed]) = list_sort(needed)
), texts AS (
    SELECT *, [if(fields[p] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, fields[p])
               FOR p IN positions] AS t,
           '[+-]?(\d+\.?\d*|\.\d+)' AS plain_number
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
), typed AS (
    SELECT *, t[1] AS invoice_no, t[2] AS stock_code, t[3] AS description,
           if(regexp_full_match(t[4], '[+-]?\d+'), try_cast(t[4] AS BIGINT), NULL) AS quantity,
           if(regexp_full_match(t[5], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND t[5] >= '0001',
              try_cast(t[5] AS TIMESTAMP), NULL) AS invoice_date,
           if(regexp_full_match(t[6], plain_number), try_cast(t[6] AS DECIMAL(18, 4)), NULL) AS unit_price,
           if(regexp_full_match(t[7], plain_number) AND isfinite(try_cast(t[7] AS DOUBLE)),
              try_cast(t[7] AS DOUBLE), NULL) AS customer_id,
           t[8] AS country,
           if(t[9] IN ('True', 'False'), t[9] = 'True', NULL) AS is_cancelled,
           if(regexp_full_match(t[10], plain_number), try_cast(t[10] AS DECIMAL(18, 4)), NULL) AS total_price
    FROM texts
)
SELECT * EXCLUDE (fields, names, positions, t, plain_number),
       CASE
           WHEN names IS NULL THEN 'bad_header'
           WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_shape'
           WHEN [t[p] IS NULL FOR p IN [4, 5, 6, 7, 9, 10]] <> [quantity IS NULL, invoice_date IS NULL,
                 unit_price IS NULL, customer_id IS NULL, is_cancelled IS NULL, total_price IS NULL] THEN 'bad_value'
       END AS reason
FROM typed
