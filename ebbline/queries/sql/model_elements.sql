-- uses: clipped_cells, feature_names, temporal_split
WITH elements AS (
    SELECT feature AS name, feature, place, NULL::DOUBLE AS category
    FROM feature_names WHERE feature <> 'month_frecuency'
    UNION
    SELECT feature || '_' || replace(regexp_replace(clipped::VARCHAR, '\.0$', ''), '.', '_'), feature, place, clipped
    FROM clipped_cells JOIN feature_names USING (feature) JOIN temporal_split USING (customer_id, window_id)
    WHERE feature = 'month_frecuency' AND split_name = 'train'
)
SELECT (row_number() OVER (ORDER BY place, category))::INT AS element_no, name, feature, category
FROM elements
WHERE (SELECT count(DISTINCT split_name) FROM temporal_split) = 3
