-- uses: csv_verdicts
SELECT * EXCLUDE (reason) FROM csv_verdicts WHERE reason IS NULL
