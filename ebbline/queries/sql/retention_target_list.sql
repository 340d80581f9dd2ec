-- uses: score_current_customers
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY value_at_risk DESC, customer_id))::INT AS rank_no,
       customer_id, total_value_obs, score, value_at_risk,
       value_at_risk / nullif(sum(value_at_risk) OVER (PARTITION BY model_name), 0) AS share_of_risk
FROM (SELECT *, score * total_value_obs::DOUBLE AS value_at_risk FROM score_current_customers WHERE total_value_obs > 0)
QUALIFY rank_no <= 100
