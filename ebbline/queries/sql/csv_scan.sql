-- uses: csv_ingest
SELECT * EXCLUDE (file_name, line_no) FROM csv_ingest
