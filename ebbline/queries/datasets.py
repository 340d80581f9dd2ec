"""Queries that run a batch job and return its persisted output."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.jobs.daily_store import DailyStore
from ebbline.jobs.etl import FeatureDataset, run_csv_etl, run_etl, run_table_etl
from ebbline.jobs.ingest import ingest
from ebbline.jobs.refresh import publish_history, refresh_features
from ebbline.jobs.training_export import export_training_set
from ebbline.models.preparation import (
    FEATURE_VECTOR,
    IndicatorEncoderModel,
    Preparation,
)
from ebbline.operators.feature_table import clipped_features, period_and_features
from ebbline.operators.sampling import monthly_sample
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize, new_scratch_path
from ebbline.plans.sizing import spread
from ebbline.queries import inputs
from ebbline.queries.inputs import empty_on_insufficient_data
from ebbline.schemas import FEATURE_KEYS, LABEL, LINE_COLUMNS
from ebbline.sources.csv_files import RESTORED_CSV_OPTIONS, read_export_files
from ebbline.sources.csv_lines import accepted_lines, parse_exports
from ebbline.sources.storage import join_path, to_uri
from ebbline.sources.tables import read_table, table_path, write_table


def churn_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn ETL from raw invoice lines to a clipped, labelled feature dataset named after its period."""
    return _read_dataset(
        spark,
        run_etl(
            spark, table_path(data_dir, "invoice_lines"), new_scratch_path(spark, "etl")
        ),
    )


def churn_etl_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn ETL on a directory of CSV exports, quarantining malformed lines."""
    export_dir = inputs.restore_export_folder(spark, data_dir)
    return _read_dataset(
        spark,
        run_csv_etl(
            spark, export_dir, new_scratch_path(spark, "etl"), RESTORED_CSV_OPTIONS
        ),
    )


def churn_etl_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn ETL on invoice lines prepared upstream, skipping the cleaning step."""
    lines_df = read_table(spark, data_dir, "prepared_lines")
    return _read_dataset(spark, run_table_etl(lines_df, new_scratch_path(spark, "etl")))


def churn_etl_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn ETL with the month one-hot encoded.

    The indicator columns depend on the data, so they are returned as the ``month_flags`` array, along with
    the corresponding ``month_values`` from the saved encoder.
    """
    dataset = run_etl(
        spark,
        table_path(data_dir, "invoice_lines"),
        new_scratch_path(spark, "etl"),
        encode=True,
    )
    indicators = IndicatorEncoderModel.load(dataset.artifact("encoder")).indicators
    output_cols = {
        "month_values": F.lit(list(indicators.values())).cast("array<double>"),
        "month_flags": F.array(*indicators).cast("array<double>"),
        "dataset": F.lit(dataset.name),
    }
    return dataset.read(spark).withColumns(output_cols).drop(*indicators)


def sampled_etl_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the churn ETL on ten random cleaned lines per month to verify that it writes output."""
    sample_df = materialize(
        monthly_sample(inputs.clean(spark, data_dir), size=10).select(*LINE_COLUMNS)
    )
    return _read_dataset(
        spark, run_table_etl(sample_df, new_scratch_path(spark, "trial"))
    )


@empty_on_insufficient_data(
    "customer_id string, window_id int, split_name string, features array<double>, churn int"
)
def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back the train, validation and test sets, with encoding and scaling fitted on the train set."""
    period, features_df = period_and_features(inputs.clean(spark, data_dir))
    paths = export_training_set(
        materialize(features_df), new_scratch_path(spark, "training-set"), period
    )
    return spark.read.parquet(paths.train, paths.validation, paths.test)


@empty_on_insufficient_data(
    "customer_id string, window_id int, features array<double>, churn int"
)
def apply_saved_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the main shop's encoder and scaler, then apply them to another shop's customers."""
    output_dir = new_scratch_path(spark, "preparation")
    artifact_paths = join_path(output_dir, "encoder"), join_path(output_dir, "scaler")
    _, other_shop_df = run_concurrently(
        spark,
        [
            lambda: inputs.load_training_set(spark, data_dir).preparation.save(
                *artifact_paths
            ),
            lambda: clipped_features(read_table(spark, data_dir, "prepared_lines")),
        ],
    )
    prepared_df = Preparation.load(*artifact_paths).transform(other_shop_df)
    return prepared_df.select(
        *FEATURE_KEYS, vector_to_array(FEATURE_VECTOR).alias(FEATURE_VECTOR), LABEL
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as typed invoice lines, mapping columns by header name and quarantining invalid lines."""
    parsed_df = materialize(parse_exports(spread(inputs.load_exports(spark, data_dir))))
    return spark.read.parquet(
        ingest(parsed_df, new_scratch_path(spark, "ingest")).lines
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports from a directory of CSV files and return the valid, typed invoice lines."""
    parsed_df = read_export_files(
        spark, inputs.restore_export_folder(spark, data_dir), RESTORED_CSV_OPTIONS
    )
    return accepted_lines(parsed_df).select(*LINE_COLUMNS)


def uri_storage_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned lines through a storage URI to check that shared storage preserves them."""
    output_path = table_path(
        to_uri(spark, new_scratch_path(spark, "lines")), "clean_lines"
    )
    return spark.read.parquet(write_table(inputs.clean(spark, data_dir), output_path))


def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored daily table, one posting month at a time, and return the table."""
    store = DailyStore(spark, new_scratch_path(spark, "daily-store"))
    store.load_history(inputs.clean(spark, data_dir))
    store.merge_backlog(inputs.load_clean_feed(spark, data_dir))
    return store.daily.read()


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical feature dataset, then refresh it with the feed's new and late-arriving lines."""
    output_dir = new_scratch_path(spark, "refresh")
    store = DailyStore(spark, join_path(output_dir, "store"))
    published = publish_history(store, inputs.clean(spark, data_dir), output_dir)
    return _read_dataset(
        spark,
        refresh_features(store, published, inputs.load_clean_feed(spark, data_dir)),
    )


def _read_dataset(spark: SparkSession, dataset: FeatureDataset) -> DataFrame:
    return dataset.read(spark).withColumn("dataset", F.lit(dataset.name))
