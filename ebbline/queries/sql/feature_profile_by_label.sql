-- uses: feature_cells
SELECT feature, churn, count(value) AS value_count, count(*) - count(value) AS null_count, avg(value) AS mean_value,
       stddev_pop(value) AS deviation, min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM feature_cells GROUP BY ALL
