SELECT 3 AS obs_months, 3 AS label_months
