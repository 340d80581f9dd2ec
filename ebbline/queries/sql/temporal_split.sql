-- uses: churn_labels
SELECT customer_id, window_id,
       CASE max(window_id) OVER () - window_id
           WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train'
       END AS split_name,
       churn
FROM churn_labels
