"""Command-line interface. Every command prints a JSON report of its outputs."""

import argparse
import dataclasses
import datetime
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.analysis.checks import check_stages
from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.jobs.daily_store import DailyStore
from ebbline.jobs.etl import FeatureDataset, run_etl
from ebbline.jobs.evaluate import (
    Evaluation,
    evaluate_linear_models,
    evaluate_stored_model,
)
from ebbline.jobs.ingest import IngestionReport, ingest
from ebbline.jobs.metrics_history import record_metrics
from ebbline.jobs.refresh import publish_history, refresh_features
from ebbline.jobs.registry import ModelRegistry
from ebbline.jobs.score_history import backfill_scores
from ebbline.jobs.train import TrainingRun, train_on_dataset
from ebbline.jobs.training_export import export_training_set
from ebbline.models.current import current_scores, score_current_with_pipeline
from ebbline.models.linear import load_linear_models
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import build_current_features, recent_rollup
from ebbline.queries.catalog import all_queries
from ebbline.session import get_session
from ebbline.sources.csv_lines import DEFAULT_CSV_OPTIONS, CsvOptions
from ebbline.sources.deliveries import CsvDelivery, Delivery, ParquetDelivery
from ebbline.sources.storage import ObjectStoreConfig
from ebbline.sources.tables import read_lines, table_path, write_table
from ebbline.streaming.customers import CustomerActivity, InactivityAlerts
from ebbline.streaming.lines import CleanLines, CsvIngestion
from ebbline.streaming.monitor import ScoreMonitor
from ebbline.streaming.rollups import (
    ChurnLabels,
    CurrentScores,
    DailyRollup,
    HistoryJob,
)

Arguments = argparse.Namespace
Report = dict[str, object]

_STREAMING_JOBS = {
    "clean-lines": CleanLines,
    "csv-arrivals": CsvIngestion,
    "daily-rollup": DailyRollup,
    "churn-labels": ChurnLabels,
    "current-scores": CurrentScores,
    "customer-activity": CustomerActivity,
    "lapse-alerts": InactivityAlerts,
    "score-monitor": ScoreMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    try:
        report = args.run(get_session(), args)
    except (ValueError, AnalysisException) as error:
        print(f"ebbline: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2))
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    churn_parser = argparse.ArgumentParser(add_help=False)
    churn_parser.add_argument(
        "--obs-months", type=int, default=DEFAULT_CONFIG.obs_months
    )
    churn_parser.add_argument(
        "--label-months", type=int, default=DEFAULT_CONFIG.label_months
    )
    churn_parser.add_argument(
        "--churn-threshold", type=float, default=DEFAULT_CONFIG.churn_threshold
    )
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--timestamp-format",
        help="a Spark datetime pattern, for dates in text that is not ISO",
    )
    csv_parser = argparse.ArgumentParser(add_help=False, parents=[date_parser])
    csv_parser.add_argument("--delimiter", default=DEFAULT_CSV_OPTIONS.delimiter)
    csv_parser.add_argument("--encoding", default=DEFAULT_CSV_OPTIONS.encoding)
    csv_parser.add_argument("--quote", default=DEFAULT_CSV_OPTIONS.quote)
    csv_parser.add_argument("--decimal-mark", default=DEFAULT_CSV_OPTIONS.decimal_mark)
    csv_parser.add_argument(
        "--quoted-line-breaks", action="store_true", help="let quoted fields span lines"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    source_parser.add_argument(
        "--source", choices=("parquet", "csv", "prepared"), default="parquet"
    )
    source_parser.add_argument(
        "--input-endpoint", help="the object store of an s3a:// input"
    )
    source_parser.add_argument(
        "--output-endpoint", help="the object store of an s3a:// output"
    )
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target-window", type=int, help="the test window (default: the last)"
    )
    model_parser = argparse.ArgumentParser(add_help=False)
    model_group = model_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="a model saved by 'train' or 'run'")
    model_group.add_argument("--terms", help="a table of logistic model terms")

    parser = argparse.ArgumentParser(
        prog="ebbline", description="Customer-churn jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        positionals: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positionals.split():
            subparser.add_argument(arg_name)
        return subparser

    etl_parser = add_command("etl", _etl, "input output", churn_parser, source_parser)
    etl_parser.add_argument(
        "--encode",
        action="store_true",
        help="one-hot encode the month and save the encoder",
    )
    add_command("ingest", _ingest, "input output", csv_parser)
    add_command("check", _check, "input output", churn_parser)
    add_command("training-set", _training_set, "dataset", target_parser)
    add_command("train", _train, "dataset", target_parser)
    add_command(
        "run", _run, "input output", churn_parser, source_parser, target_parser
    ).set_defaults(encode=False)
    add_command("promote", _promote, "dataset registry")
    evaluate_parser = add_command(
        "evaluate", _evaluate, "dataset output", model_parser, target_parser
    )
    evaluate_parser.add_argument("--metrics", help="a folder for the metrics as JSON")
    add_command(
        "score", _score, "input output", model_parser, churn_parser, date_parser
    )
    backfill_parser = add_command(
        "backfill-scores",
        _backfill_scores,
        "input terms output",
        churn_parser,
        date_parser,
    )
    backfill_parser.add_argument(
        "--month-end",
        action="append",
        type=datetime.date.fromisoformat,
        help="default: all",
    )
    metrics_parser = add_command("record-metrics", _record_metrics, "score_log output")
    metrics_parser.add_argument(
        "--day", help="yyyy-MM-dd (default: every day in the log)"
    )
    add_command(
        "load-history", _load_history, "input store output", churn_parser, date_parser
    )
    add_command("refresh", _refresh, "input store dataset", churn_parser, date_parser)
    add_command("compact", _compact, "store")
    stream_parser = add_command(
        "stream", _stream, "input output", churn_parser, csv_parser
    )
    stream_parser.add_argument("--job", choices=_STREAMING_JOBS, required=True)
    stream_parser.add_argument(
        "--history", help="raw lines to load first (churn-labels and current-scores)"
    )
    stream_parser.add_argument(
        "--terms", help="a table of logistic model terms (current-scores)"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--compact",
        action="store_true",
        help="after catching up, fold all changes into the tables",
    )
    add_command("query", _query, "name data_dir output")
    return parser


def _etl(spark: SparkSession, args: Arguments) -> Report:
    """Turn invoice lines into a clipped, labelled feature dataset."""
    output_storage = ObjectStoreConfig(args.output_endpoint)
    dataset = run_etl(
        spark,
        _build_input_source(args),
        args.output,
        _build_config(args),
        args.encode,
        output_storage,
    )
    encoder_report = {"encoder": dataset.artifact("encoder")} if args.encode else {}
    return {
        "dataset": dataset.path,
        **encoder_report,
        **_ingestion_report(dataset.intake),
    }


def _ingest(spark: SparkSession, args: Arguments) -> Report:
    """Read CSV exports into a typed table and a quarantine."""
    parsed_df, unread_files = CsvDelivery(args.input, _build_csv_options(args)).parse(
        spark
    )
    result = ingest(parsed_df, args.output, unread_files)
    return {"lines": result.lines, **_ingestion_report(result.intake)}


def _check(spark: SparkSession, args: Arguments) -> Report:
    """Run the data-quality checks on every stage of the main job."""
    checks_df = check_stages(read_lines(spark, args.input), _build_config(args))
    checks_path = write_table(checks_df, table_path(args.output, "stage_checks"))
    failures = spark.read.parquet(checks_path).filter("NOT passed").collect()
    return {
        "checks": checks_path,
        "failed": {f"{row.stage}.{row.check_name}": row.violations for row in failures},
    }


def _training_set(spark: SparkSession, args: Arguments) -> Report:
    """Store scaled train, validation and test sets beside a feature dataset."""
    dataset = FeatureDataset.at(args.dataset)
    paths = export_training_set(
        dataset.read(spark), dataset.folder, dataset.period, args.target_window
    )
    return dataclasses.asdict(paths)


def _train(spark: SparkSession, args: Arguments) -> Report:
    """Train the standard candidates on a feature dataset, then save and evaluate the best."""
    return _training_report(
        train_on_dataset(
            spark, FeatureDataset.at(args.dataset), target_window=args.target_window
        )
    )


def _run(spark: SparkSession, args: Arguments) -> Report:
    """Run 'etl' and then 'train'."""
    report = _etl(spark, args)
    return report | _train(
        spark, Arguments(dataset=report["dataset"], target_window=args.target_window)
    )


def _promote(spark: SparkSession, args: Arguments) -> Report:
    """Register a model for each new window of a feature dataset, and put it in service if it is better."""
    registry = ModelRegistry(spark, args.registry)
    added_versions = registry.catch_up(spark.read.parquet(args.dataset))
    active_version = registry.in_service()
    return {
        "added": added_versions,
        "in_service": active_version and registry.location(active_version),
    }


def _evaluate(spark: SparkSession, args: Arguments) -> Report:
    """Evaluate saved models on the test window of a feature dataset."""
    features_df = spark.read.parquet(args.dataset)
    common_args = args.output, args.metrics, args.target_window
    if args.model:
        return _evaluation_report(
            evaluate_stored_model(features_df, args.model, args.model, *common_args)
        )
    models = load_linear_models(spark.read.parquet(args.terms))
    return _evaluation_report(evaluate_linear_models(features_df, models, *common_args))


def _score(spark: SparkSession, args: Arguments) -> Report:
    """Score the current customers with saved models."""
    config = _build_config(args)
    features_df = build_current_features(
        recent_rollup(_read_clean_input(spark, args), config), config
    )
    if args.model:
        scores_df = score_current_with_pipeline(
            features_df, PipelineModel.load(args.model), args.model
        )
    else:
        scores_df = current_scores(
            features_df, load_linear_models(spark.read.parquet(args.terms))
        )
    return {"scores": write_table(scores_df, table_path(args.output, "current_scores"))}


def _backfill_scores(spark: SparkSession, args: Arguments) -> Report:
    """Store the scores of past month ends under saved models, with the outcomes known by now."""
    models = load_linear_models(spark.read.parquet(args.terms))
    month_ends = backfill_scores(
        _read_clean_input(spark, args),
        models,
        args.output,
        args.month_end,
        _build_config(args),
    )
    return {"scores": args.output, "month_ends": list(map(str, month_ends))}


def _record_metrics(spark: SparkSession, args: Arguments) -> Report:
    """Add scoring days to the day-partitioned metrics table."""
    log_df = spark.read.parquet(args.score_log)
    record_metrics(
        (
            log_df.filter(F.col("scored_at").cast("date") == args.day)
            if args.day
            else log_df
        ),
        args.output,
    )
    return {"metrics": args.output}


def _load_history(spark: SparkSession, args: Arguments) -> Report:
    """Like 'etl', but keep a store from which the dataset can be refreshed."""
    dataset = publish_history(
        DailyStore(spark, args.store),
        _read_clean_input(spark, args),
        args.output,
        _build_config(args),
    )
    return {"dataset": dataset.path}


def _refresh(spark: SparkSession, args: Arguments) -> Report:
    """Merge feed lines into a store and bring its latest feature dataset up to date."""
    store = DailyStore(spark, args.store)
    dataset = FeatureDataset.at(args.dataset)
    return {
        "dataset": refresh_features(
            store, dataset, _read_clean_input(spark, args), _build_config(args)
        ).path
    }


def _compact(spark: SparkSession, args: Arguments) -> Report:
    """Fold the merged changes of a store into its tables, and list the folders that are no longer needed."""
    return {"removable": DailyStore(spark, args.store).compact()}


def _stream(spark: SparkSession, args: Arguments) -> Report:
    """Process the files that arrive in a folder with a streaming job."""
    job_class = _STREAMING_JOBS[args.job]
    job_kwargs = {"config": _build_config(args)}
    if job_class is CsvIngestion:
        job_kwargs["options"] = _build_csv_options(args)
    elif _build_csv_options(args) != DEFAULT_CSV_OPTIONS:
        raise ValueError(
            f"{args.job} reads typed Parquet files and takes no CSV or date options"
        )
    if job_class is CurrentScores:
        if not args.terms:
            raise ValueError("current-scores needs --terms")
        job_kwargs["models"] = load_linear_models(spark.read.parquet(args.terms))
    job = job_class(spark, args.output, **job_kwargs)
    if args.history:
        if not isinstance(job, HistoryJob):
            raise ValueError(f"{args.job} takes no --history")
        job.load_history(read_lines(spark, args.history))
    if args.every:
        job.start(job.watch(args.input), processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.input)
    report = {"folder": args.output}
    if isinstance(job, CsvIngestion):
        report |= _ingestion_report(job.intake())
    if args.compact:
        report["removable"] = job.compact()
    return report


def _query(spark: SparkSession, args: Arguments) -> Report:
    """Store the result of a ready-made query on a folder of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(
            f"Unknown query {args.name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return {
        "result": write_table(
            queries[args.name](spark, args.data_dir), table_path(args.output, args.name)
        )
    }


def _build_config(args: Arguments) -> ChurnConfig:
    return ChurnConfig(args.obs_months, args.label_months, args.churn_threshold)


def _build_csv_options(args: Arguments) -> CsvOptions:
    option_names = (
        "delimiter",
        "encoding",
        "timestamp_format",
        "quote",
        "decimal_mark",
        "quoted_line_breaks",
    )
    return CsvOptions(**{name: getattr(args, name) for name in option_names})


def _build_input_source(args: Arguments) -> Delivery:
    storage = ObjectStoreConfig(args.input_endpoint)
    if args.source == "csv":
        return CsvDelivery(args.input, _build_csv_options(args), storage)
    return ParquetDelivery(
        args.input,
        args.timestamp_format,
        storage,
        needs_cleaning=args.source == "parquet",
    )


def _ingestion_report(ingestion: IngestionReport) -> Report:
    """Return the ingestion counts. Raise ``ValueError`` if there was input but no line was accepted."""
    report = dataclasses.asdict(ingestion)
    if not ingestion.accepted and (ingestion.rejected or ingestion.unread_files):
        raise ValueError(f"No line was accepted: {json.dumps(report)}")
    return report


def _read_clean_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return clean_lines(
        read_lines(spark, args.input), timestamp_format=args.timestamp_format
    )


def _training_report(run: TrainingRun) -> Report:
    return {
        "dataset": run.dataset.path,
        "model": run.model_location,
        **_evaluation_report(run.evaluation),
    }


def _evaluation_report(evaluation: Evaluation) -> Report:
    return {
        "roc_auc": dict(evaluation.summary.select("model_name", "roc_auc").collect()),
        "confusion_matrix": evaluation.confusion_matrix,
        "roc_curve": evaluation.roc_curve,
        "metrics": evaluation.metrics,
    }
