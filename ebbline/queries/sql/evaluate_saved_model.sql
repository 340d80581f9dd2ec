-- uses: scored_cases=saved_model_cases, model_metrics
SELECT model_name, period AS window_id, cases AS test_rows, true_negatives, false_positives, false_negatives,
       true_positives, accuracy, precision_score, recall_score, f1_score, roc_auc
FROM model_metrics
