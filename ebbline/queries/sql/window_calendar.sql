-- uses: calendars
SELECT window_id, obs_ini, obs_end, churn_ini, churn_end FROM calendars
