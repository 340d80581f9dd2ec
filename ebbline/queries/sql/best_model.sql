-- uses: scored_cases=cases_by_window, model_metrics
SELECT model_name, list_position, period AS window_id, cases AS validation_rows, roc_auc AS validation_auc,
       (count(*) OVER ())::INT AS competitors
FROM model_metrics JOIN model_candidates USING (model_name)
WHERE period = (SELECT max(period) - 1 FROM scored_cases) AND roc_auc IS NOT NULL
QUALIFY row_number() OVER (ORDER BY roc_auc DESC, list_position, model_name) = 1
