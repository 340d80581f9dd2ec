-- uses: source_lines=history_and_feed_lines, score_current_customers
SELECT * FROM score_current_customers
