-- uses: window_customers, window_anchor_join
SELECT window_id,
       count(*) FILTER (was_observed) AS observed_customers,
       count(*) FILTER (came_back) AS label_customers,
       count(*) FILTER (was_observed AND came_back) AS returning_customers,
       count(*) FILTER (was_observed AND NOT came_back) AS absent_customers,
       count(*) FILTER (came_back AND NOT was_observed) AS unobserved_customers,
       obs_anchor, label_anchor
FROM window_anchor_join LEFT JOIN window_customers USING (window_id)
GROUP BY ALL
