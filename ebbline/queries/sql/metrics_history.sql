-- uses: scored_cases=cases_by_day, model_metrics
SELECT period AS run_date, model_name,
       unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
       unnest([accuracy, precision_score, recall_score, f1_score, roc_auc]) AS metric_value
FROM model_metrics
