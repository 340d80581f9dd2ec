-- uses: scored_cases=cases_by_cutoff, model_metrics
SELECT model_name, period AS cutoff_percent, true_negatives, false_positives, false_negatives, true_positives,
       accuracy, precision_score, recall_score, f1_score,
       row_number() OVER (
           PARTITION BY model_name
           ORDER BY true_positives / greatest(true_positives + false_positives + positives, 1) DESC, period
       ) = 1 AS is_best
FROM model_metrics
