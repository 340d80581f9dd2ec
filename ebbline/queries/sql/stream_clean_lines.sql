-- uses: source_lines=feed_lines, clean_transactions
SELECT * FROM clean_transactions
