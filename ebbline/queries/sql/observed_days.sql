-- uses: calendars
SELECT * FROM daily_rollup JOIN calendars ON invoice_date BETWEEN obs_ini AND obs_end
