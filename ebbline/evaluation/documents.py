"""Read and write metrics as JSON Lines, with one nested document per model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.evaluation.decisions import classification_report
from ebbline.evaluation.score_log import BY_MODEL
from ebbline.functions.sql import quote
from ebbline.sources.storage import join_path, replace_folder

_REPORT_LABELS = ("0", "1", "macro avg", "weighted avg")

# Maps classification report columns to their JSON keys.
_REPORT_METRIC_KEYS = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
    "support": "support",
}


def write_metrics_json(summary_df: DataFrame, output_dir: str) -> str:
    """Overwrite ``<output_dir>/metrics.json`` with one document per summary row, and return that path.

    The keys are ``model_name``, ``roc_auc`` and ``classification_report``. An undefined AUC is written as
    null, and a class that does not occur is omitted.
    """
    fields_sql = ", ".join(
        f"{column} AS {quote(key)}" for column, key in _REPORT_METRIC_KEYS.items()
    )
    entry_exprs = [
        f"max(struct({fields_sql})) FILTER (WHERE entry = '{label}') AS {quote(label)}"
        for label in _REPORT_LABELS
    ]
    report_struct = F.expr(
        f"struct({', '.join(entry_exprs)}, max(accuracy) AS accuracy)"
    )
    group_cols = [*BY_MODEL, "roc_auc"]
    # Drop null report entries with to_json, because the writer keeps null fields to preserve a null AUC.
    documents_df = (
        classification_report(summary_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.parse_json(F.to_json(report_struct, {"ignoreNullFields": "true"})).alias(
                "classification_report"
            )
        )
    )
    path = join_path(output_dir, "metrics.json")
    replace_folder(
        summary_df.sparkSession,
        path,
        partial(documents_df.write.json, ignoreNullFields=False),
    )
    return path


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """Read and flatten the documents to one row per model and metric, joining nested keys into ``json_path``."""
    entry_fields = ", ".join(
        f"{quote(label)}: map<string, double>" for label in _REPORT_LABELS
    )
    schema = f"model_name string, roc_auc double, classification_report struct<accuracy: double, {entry_fields}>"
    json_paths = [["roc_auc"], ["classification_report", "accuracy"]]
    json_paths += [
        ["classification_report", label, key]
        for label in _REPORT_LABELS
        for key in _REPORT_METRIC_KEYS.values()
    ]
    stack_args = ", ".join(
        f"'{'/'.join(keys)}', {'.'.join(map(quote, keys))}" for keys in json_paths
    )
    return (
        spark.read.schema(schema)
        .json(path)
        .selectExpr(
            *BY_MODEL,
            f"stack({len(json_paths)}, {stack_args}) AS (json_path, metric_value)",
        )
        .filter("metric_value IS NOT NULL OR json_path = 'roc_auc'")
    )
