-- uses: churn_etl
SELECT *, [(category = month_frecuency)::DOUBLE FOR category IN month_values] AS month_flags
FROM (SELECT *, (SELECT list_sort(list(DISTINCT month_frecuency)) FROM churn_etl) AS month_values FROM churn_etl)
