-- uses: clipped_cells
WITH inputs AS (
    SELECT customer_id, window_id, feature, clipped AS x FROM clipped_cells
    UNION ALL
    SELECT customer_id, window_id, feature || '_' || m, (clipped = m)::DOUBLE
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM clipped_cells WHERE feature = 'month_frecuency')
    UNION ALL
    SELECT customer_id, window_id, 'intercept', 1 FROM churn_labels
)
SELECT model_name, customer_id, window_id, feature, weight * (x - center) / if(spread = 0, 1, spread) AS contribution
FROM inputs JOIN model_terms USING (feature)
WHERE x IS NOT NULL AND isfinite(weight) AND isfinite(center) AND isfinite(spread)
