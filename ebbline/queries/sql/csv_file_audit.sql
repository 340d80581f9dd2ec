-- uses: csv_verdicts
SELECT file_name,
       count(line_no) AS data_lines,
       count(line_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'bad_header') AS bad_header,
       count(*) FILTER (reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reason = 'bad_value') AS bad_value,
       min(invoice_date::DATE) FILTER (reason IS NULL) AS first_date,
       max(invoice_date::DATE) FILTER (reason IS NULL) AS last_date
FROM (SELECT DISTINCT file_name FROM invoice_exports) LEFT JOIN csv_verdicts USING (file_name)
GROUP BY ALL
