"""SQL expressions for predictions, confusion counts and classification metrics. Class 1 is positive."""

from ebbline.functions.numeric import ratio_or_zero

IS_VALID_SCORE = "score BETWEEN 0 AND 1"
HAS_KNOWN_OUTCOME = "outcome IN (0, 1)"

# A score of exactly 0.5 is predicted negative (no churn).
IS_PREDICTED_POSITIVE = "score > 0.5D"
PREDICTION = f"int({IS_PREDICTED_POSITIVE})"

CONFUSION_COUNTS = {
    "true_negatives": f"count_if(outcome = 0 AND NOT {IS_PREDICTED_POSITIVE})",
    "false_positives": f"count_if(outcome = 0 AND {IS_PREDICTED_POSITIVE})",
    "false_negatives": f"count_if(outcome = 1 AND NOT {IS_PREDICTED_POSITIVE})",
    "true_positives": f"count_if(outcome = 1 AND {IS_PREDICTED_POSITIVE})",
}
TOTAL_COUNT = f"({' + '.join(CONFUSION_COUNTS)})"


def class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Return SQL for one class's precision, recall and F1. Each is 0 if its denominator is zero."""
    return {
        "precision_score": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall_score": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1_score": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


BINARY_METRICS = {
    "accuracy": ratio_or_zero("true_negatives + true_positives", TOTAL_COUNT),
    **class_metrics("true_positives", "false_positives", "false_negatives"),
}
