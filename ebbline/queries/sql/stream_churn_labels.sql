-- uses: source_lines=history_and_feed_lines, churn_labels
SELECT * FROM churn_labels
