-- uses: source_lines=csv_ingest, churn_etl
SELECT * FROM churn_etl
