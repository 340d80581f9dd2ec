-- uses: churn_features
SELECT *
FROM (SELECT customer_id, window_id, churn, COLUMNS(* EXCLUDE (customer_id, window_id, churn))::DOUBLE
      FROM churn_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, window_id, churn))))
