-- uses: feed_lines
SELECT * FROM invoice_lines
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, posted_at) FROM feed_lines
