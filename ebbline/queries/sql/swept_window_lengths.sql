SELECT obs_months, unnest([1, 2, 3, 6]) AS label_months FROM (SELECT unnest([1, 2, 3, 6]) AS obs_months)
