"""The main ETL job, which builds a clipped and labelled feature dataset from invoice lines.

The dataset is named after the month range of its lines and overwrites any dataset of the same name, so an
interrupted job can simply be rerun.
"""

import re
from dataclasses import dataclass, field, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.jobs.ingest import IngestionReport, account_for, clean_accepted_lines
from ebbline.models.preparation import IndicatorEncoder
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import period_and_features
from ebbline.plans.concurrency import run_concurrently
from ebbline.plans.materialize import materialize
from ebbline.sources.csv_lines import DEFAULT_CSV_OPTIONS, CsvOptions
from ebbline.sources.deliveries import CsvDelivery, Delivery, PreparedTable
from ebbline.sources.storage import (
    DEFAULT_STORE_CONFIG,
    ObjectStoreConfig,
    join_path,
    replace_folder,
)
from ebbline.sources.tables import read_lines, write_table


@dataclass(frozen=True)
class FeatureDataset:
    """A stored feature table. ``period`` is ``START_END``, the first and last month of its lines as yyyyMM.

    ``intake`` holds the ingestion report when the dataset is returned by a run on a delivery.
    """

    folder: str
    period: str
    intake: IngestionReport | None = field(default=None, compare=False)

    @classmethod
    def at(cls, path: str) -> "FeatureDataset":
        """Return a reference to the dataset that an earlier run wrote to ``path``."""
        match = re.fullmatch(r"(?:(.*)/)?data_([^/]+)\.parquet/*", str(path))
        if match is None:
            raise ValueError(
                f"A feature dataset is named data_START_END.parquet, got {path}"
            )
        return cls("." if match[1] is None else match[1], match[2])

    @property
    def name(self) -> str:
        """The dataset's name without its folder."""
        return f"data_{self.period}.parquet"

    @property
    def path(self) -> str:
        """The dataset's full path."""
        return join_path(self.folder, self.name)

    def artifact(self, kind: str) -> str:
        """Return the path of an artifact stored next to the dataset, such as its 'encoder'."""
        return join_path(self.folder, f"{kind}_data_{self.period}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset from Parquet."""
        return spark.read.parquet(self.path)


def run_etl(
    spark: SparkSession,
    source: Delivery | str | PathLike,
    output_folder: str,
    config: ChurnConfig = DEFAULT_CONFIG,
    encode: bool = False,
    output_storage: ObjectStoreConfig = DEFAULT_STORE_CONFIG,
) -> FeatureDataset:
    """Build and write features from a delivery or from raw lines at a Parquet path.

    A delivery's malformed records are quarantined in the output folder. A plain path is trusted, so any malformed
    record fails the job. With ``encode``, the table is written model-ready, with the customer id dropped and the
    month encoded as indicator columns, and the fitted encoder is saved as the dataset's 'encoder' artifact.
    """
    output_storage.attach(spark, output_folder)
    if not isinstance(source, Delivery):
        lines = clean_lines(read_lines(spark, source), config.excluded_descriptions)
        return _build_and_write_features(lines, output_folder, config, encode)
    parsed, unread_files = source.parse(spark)
    report, dataset = run_concurrently(
        spark,
        [
            lambda: account_for(parsed, output_folder, unread_files),
            lambda: _build_and_write_features(
                clean_accepted_lines(parsed, source, config),
                output_folder,
                config,
                encode,
            ),
        ],
    )
    return replace(dataset, intake=report)


def run_csv_etl(
    spark: SparkSession,
    input_location: str,
    output_folder: str,
    options: CsvOptions = DEFAULT_CSV_OPTIONS,
    config: ChurnConfig = DEFAULT_CONFIG,
    encode: bool = False,
) -> FeatureDataset:
    """Call ``run_etl`` on a CSV file or a folder of CSV files."""
    return run_etl(
        spark, CsvDelivery(input_location, options), output_folder, config, encode
    )


def run_table_etl(
    lines: DataFrame,
    output_folder: str,
    config: ChurnConfig = DEFAULT_CONFIG,
    encode: bool = False,
) -> FeatureDataset:
    """Call ``run_etl`` on preprocessed lines, without dropping rows or normalizing customer ids."""
    return run_etl(
        lines.sparkSession, PreparedTable(lines), output_folder, config, encode
    )


def _build_and_write_features(
    lines: DataFrame, output_folder: str, config: ChurnConfig, encode: bool
) -> FeatureDataset:
    period, features = period_and_features(lines, config)
    dataset = FeatureDataset(output_folder, period)
    if encode:
        features = materialize(features)
        encoder = IndicatorEncoder().fit(features)
        replace_folder(lines.sparkSession, dataset.artifact("encoder"), encoder.save)
        features = encoder.transform(features).drop("customer_id")
    write_table(features, dataset.path)
    return dataset
