-- uses: model_metrics
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([true_negatives, false_positives, false_negatives, true_positives]) AS cases
FROM model_metrics
