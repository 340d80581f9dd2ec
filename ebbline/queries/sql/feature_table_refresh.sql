-- uses: source_lines=history_and_feed_lines, churn_etl
SELECT * FROM churn_etl
