"""Streaming job that computes monitoring metrics from the score log."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.evaluation.score_log import with_run_date
from ebbline.functions.classification import (
    CONFUSION_COUNTS,
    HAS_KNOWN_OUTCOME,
    PREDICTION,
    IS_VALID_SCORE,
)
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.schemas import SCORE_LOG_TYPES
from ebbline.sources.keyed_table import KeyedTable
from ebbline.streaming.job import MergeJob

_KEY_TYPES = {"model_name": "string", "run_date": "date"}
_COUNT_AGGREGATIONS = {
    "logged": "count(*)",
    "invalid_scores": "count_if(score IS NULL)",
    "unlabelled": f"count_if(score IS NOT NULL AND ({HAS_KNOWN_OUTCOME}) IS NOT TRUE)",
    **CONFUSION_COUNTS,
}
_MEAN_AGGREGATIONS = {"mean_score": "avg(score)", "flagged_share": f"avg({PREDICTION})"}
_MONITOR_TYPES = (
    _KEY_TYPES
    | dict.fromkeys(_COUNT_AGGREGATIONS, "bigint")
    | dict.fromkeys(_MEAN_AGGREGATIONS, "double")
)


class ScoreMonitor(MergeJob):
    """Maintains each model's daily volume, invalid scores, flag rate and confusion counts in ``<folder>/monitor``."""

    input_types = SCORE_LOG_TYPES

    def __init__(
        self, spark: SparkSession, folder: str, config: ChurnConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder, config)
        self.monitor = KeyedTable(
            spark, self._path("monitor"), _MONITOR_TYPES, list(_KEY_TYPES)
        )

    def result(self) -> DataFrame:
        return self.monitor.read()

    def compact(self) -> list[str]:
        return self.monitor.compact()

    def apply(self, updates: DataFrame) -> None:
        self.monitor.upsert(updates)

    def _updates(self, stream: DataFrame) -> DataFrame:
        score_log = with_run_date(stream.filter("model_name IS NOT NULL"))
        validated = with_sql_columns(
            score_log, {"score": f"if({IS_VALID_SCORE}, score, NULL)"}
        )
        return validated.groupBy(*_KEY_TYPES).agg(
            *aliased_columns(_COUNT_AGGREGATIONS | _MEAN_AGGREGATIONS)
        )
