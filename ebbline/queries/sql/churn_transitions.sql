-- uses: cohort_members
WITH states AS (
    SELECT *, CASE churn WHEN 0 THEN 'retained' WHEN 1 THEN 'churned' ELSE 'inactive' END AS to_state
    FROM cohort_members
), moves AS (
    SELECT *, lag(to_state, 1, 'new') OVER (PARTITION BY customer_id ORDER BY window_id) AS from_state FROM states
)
SELECT window_id, from_state, to_state, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY window_id, from_state) AS share
FROM moves WHERE window_id >= 2 GROUP BY 1, 2, 3
