"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans.materialize import new_scratch_path
from ebbline.queries import inputs
from ebbline.sources.csv_files import RESTORED_CSV_OPTIONS
from ebbline.sources.storage import join_path
from ebbline.sources.tables import read_table
from ebbline.streaming.backfill import backfill, backfill_exports
from ebbline.streaming.customers import CustomerActivity, InactivityAlerts
from ebbline.streaming.job import StreamJob
from ebbline.streaming.lines import CleanLines, CsvIngestion
from ebbline.streaming.monitor import ScoreMonitor
from ebbline.streaming.rollups import ChurnLabels, CurrentScores, DailyRollup


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and write each clean line exactly once."""
    return _replay_feed(
        CleanLines(spark, new_scratch_path(spark, "clean-lines")), data_dir
    )


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a watched directory and return monthly totals of the clean lines."""
    job = CsvIngestion(
        spark, new_scratch_path(spark, "csv-arrivals"), options=RESTORED_CSV_OPTIONS
    )
    backfill_exports(
        job, inputs.load_exports(spark, data_dir), join_path(job.folder, "inbox")
    )
    return job.result()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into the daily table, dropping lines posted more than a week after the sale."""
    return _replay_feed(
        DailyRollup(spark, new_scratch_path(spark, "daily-rollup")), data_dir
    )


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize churn labels from history, then add and update labels incrementally from the feed."""
    job = ChurnLabels(spark, new_scratch_path(spark, "churn-labels"))
    job.load_history(inputs.load_raw_lines(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score current customers with the saved models, updating the scores as feed data arrives."""
    job = CurrentScores(
        spark,
        new_scratch_path(spark, "current-scores"),
        inputs.load_saved_models(spark, data_dir),
    )
    job.load_history(inputs.load_raw_lines(spark, data_dir))
    return _replay_feed(job, data_dir)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile of each customer's purchases, returns and last activity in the feed."""
    return _replay_feed(
        CustomerActivity(spark, new_scratch_path(spark, "customer-activity")), data_dir
    )


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a customer goes three months without a purchase, with their reactivation date."""
    job = InactivityAlerts(spark, new_scratch_path(spark, "lapse-alerts"))
    return _replay_table(job, inputs.load_raw_lines(spark, data_dir), "invoice_date")


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily volume, invalid scores, flag rate and confusion counts as scores are logged."""
    job = ScoreMonitor(spark, new_scratch_path(spark, "score-monitor"))
    return _replay_table(job, read_table(spark, data_dir, "score_log"), "scored_at")


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return _replay_table(
        job, read_table(job.spark, data_dir, "invoice_feed"), "posted_at"
    )


def _replay_table(job: StreamJob, table: DataFrame, time_column: str) -> DataFrame:
    backfill(job, table, time_column, join_path(job.folder, "inbox"))
    return job.result()
