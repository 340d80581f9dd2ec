-- uses: score_current_customers
SELECT model_name, customer_id,
       (row_number() OVER (PARTITION BY model_name, customer_id ORDER BY contribution DESC, feature))::INT AS reason_no,
       feature, contribution, score
FROM score_current_customers JOIN term_contributions USING (model_name, customer_id)
WHERE prediction = 1 AND feature <> 'intercept' AND contribution > 0
QUALIFY reason_no <= 3
