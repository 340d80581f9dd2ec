-- uses: scored_cases=cases_by_window, model_metrics
SELECT model_name, period AS window_id, positives, negatives, roc_auc FROM model_metrics
