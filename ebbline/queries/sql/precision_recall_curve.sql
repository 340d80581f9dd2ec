-- uses: score_thresholds
SELECT model_name, true_positives + false_positives AS flagged, true_positives, threshold,
       true_positives / flagged AS precision_score, true_positives / all_positives AS recall_score,
       sum(precision_score * positives / all_positives) OVER (PARTITION BY model_name) AS average_precision
FROM score_thresholds
