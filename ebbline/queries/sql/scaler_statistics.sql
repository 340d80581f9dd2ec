-- uses: input_cells
SELECT *, coalesce(nullif(deviation, 0), 1) AS spread
FROM (
    SELECT element_no, name AS feature, count(value) AS value_count, avg(value) AS center,
           if(count(DISTINCT value) = 1, 0, stddev_pop(value)) AS deviation
    FROM input_cells JOIN temporal_split USING (customer_id, window_id)
    WHERE split_name = 'train'
    GROUP BY ALL
)
