-- uses: calendars
SELECT * FROM daily_rollup JOIN calendars ON invoice_date BETWEEN churn_ini AND churn_end WHERE items_net > 0
