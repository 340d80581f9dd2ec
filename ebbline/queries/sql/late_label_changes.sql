-- uses: revised=stream_churn_labels, churn_labels
SELECT customer_id, window_id,
       CASE WHEN o.churn IS NULL THEN 'added' WHEN n.churn IS NULL THEN 'removed' ELSE 'flipped' END AS change_type,
       o.churn AS old_churn, n.churn AS new_churn, o.value_churn AS old_value_churn, n.value_churn AS new_value_churn
FROM churn_labels o FULL JOIN revised n USING (customer_id, window_id)
WHERE o.churn IS DISTINCT FROM n.churn AND window_id IN (SELECT window_id FROM calendars)
