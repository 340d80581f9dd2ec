-- uses: clipped_cells
SELECT window_id, feature, count(value) AS value_count,
       count(*) FILTER (clipped - value > 1e-6) AS raised, count(*) FILTER (value - clipped > 1e-6) AS lowered,
       avg(value) AS mean_before, avg(clipped) AS mean_after,
       coalesce(max(value) - min(value) > 1e-6 AND max(clipped) - min(clipped) <= 1e-6, false) AS flattened
FROM clipped_cells GROUP BY ALL
