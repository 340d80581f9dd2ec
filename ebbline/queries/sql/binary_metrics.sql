-- uses: model_metrics
SELECT model_name, true_negatives, false_positives, false_negatives, true_positives,
       accuracy, precision_score, recall_score, f1_score
FROM model_metrics
