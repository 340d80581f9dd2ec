-- uses: clipped_cells
WITH moments AS (
    SELECT window_id, feature, count(clipped) AS n, avg(clipped) AS center,
           if(count(DISTINCT clipped) > 1, stddev_pop(clipped), NULL) AS spread
    FROM clipped_cells GROUP BY ALL
), masses AS (
    SELECT unnest([window_id, window_id + 1]) AS window_id, feature, clipped, unnest([1 / n, -1 / n]) AS mass
    FROM clipped_cells JOIN moments USING (window_id, feature) WHERE clipped IS NOT NULL
), strips AS (
    SELECT window_id, feature, abs(sum(mass) OVER along) * (lead(clipped) OVER along - clipped) AS area
    FROM masses WINDOW along AS (PARTITION BY window_id, feature ORDER BY clipped)
), areas AS (
    SELECT window_id, feature, sum(area) AS area FROM strips GROUP BY ALL
)
SELECT this.window_id, this.feature, this.n AS value_count, previous.n AS previous_count,
       this.center - previous.center AS mean_shift,
       if(this.n > 0 AND previous.n > 0, area, NULL) AS distance,
       distance / previous.spread AS relative_distance
FROM moments this
JOIN moments previous ON previous.feature = this.feature AND previous.window_id = this.window_id - 1
LEFT JOIN areas ON areas.feature = this.feature AND areas.window_id = this.window_id
