-- uses: clipped_cells, feature_names
WITH variables AS (
    SELECT * FROM feature_names UNION ALL SELECT 'churn', 20
), cells AS (
    SELECT customer_id, window_id, feature, clipped AS value FROM clipped_cells WHERE clipped IS NOT NULL
    UNION ALL SELECT customer_id, window_id, 'churn', churn FROM churn_features
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (customer_id, window_id)
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM variables a
JOIN variables b ON a.place < b.place
LEFT JOIN measured m ON m.feature_a = a.feature AND m.feature_b = b.feature
