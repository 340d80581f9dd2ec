-- uses: feed_lines
SELECT * FROM feed_lines WHERE (posted_at::DATE - invoice_date::DATE > 7) IS NOT TRUE
