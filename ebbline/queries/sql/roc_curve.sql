-- uses: score_thresholds
SELECT model_name, false_positives, true_positives, threshold,
       false_positives / all_negatives AS fpr, true_positives / all_positives AS tpr
FROM score_thresholds WHERE NOT redundant
UNION ALL
SELECT DISTINCT model_name, 0, 0, NULL, 0 / all_negatives, 0 / all_positives FROM score_thresholds
