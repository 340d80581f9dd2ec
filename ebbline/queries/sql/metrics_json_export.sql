-- uses: classification_report
SELECT model_name, unnest(['roc_auc', 'classification_report/accuracy']) AS json_path,
       unnest([roc_auc, accuracy]) AS metric_value
FROM model_metrics
UNION ALL
SELECT model_name, 'classification_report/' || entry || '/' || unnest(['precision', 'recall', 'f1-score', 'support']),
       unnest([precision_score, recall_score, f1_score, support])
FROM classification_report
