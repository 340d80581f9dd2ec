SELECT 1 AS obs_months, 3 AS label_months
