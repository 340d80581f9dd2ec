-- uses: clean_transactions=ready_lines, churn_etl
SELECT * FROM churn_etl
