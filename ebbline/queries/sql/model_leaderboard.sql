-- uses: scored_cases=cases_by_window, model_metrics
SELECT model_name, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, list_position, model_name))::INT AS rank_no,
       roc_auc, accuracy, precision_score, recall_score, f1_score,
       true_negatives, false_positives, false_negatives, true_positives
FROM model_metrics JOIN model_candidates USING (model_name)
WHERE period = (SELECT max(period) FROM scored_cases)
