-- uses: observed_days, label_days
SELECT customer_id, window_id, o.present IS NOT NULL AS was_observed, l.present IS NOT NULL AS came_back
FROM (SELECT DISTINCT customer_id, window_id, true AS present FROM observed_days) o
FULL JOIN (SELECT DISTINCT customer_id, window_id, true AS present FROM label_days) l USING (customer_id, window_id)
