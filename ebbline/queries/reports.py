"""Input data audits and reports on features, labels and customers."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis import audits, customers, labels, profiles
from ebbline.analysis.checks import check_stages
from ebbline.operators.features import churn_labels
from ebbline.operators.feed import deduplicate_feed
from ebbline.operators.rollup import (
    merge_daily_sums,
    daily_totals,
    drop_zero_net_days,
    aggregate_daily_sums,
)
from ebbline.operators.windows import window_calendar
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import spread
from ebbline.queries import inputs
from ebbline.sources.csv_lines import parse_exports


def stage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violations of each data quality check at every stage of the main job."""
    return check_stages(inputs.load_raw_lines(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted lines, rejection reasons and the date range for each CSV export."""
    exports = inputs.load_exports(spark, data_dir)
    return audits.audit_csv_files(
        parse_exports(spread(exports)), exports.filter("line_no = 1")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and value removed per cleaning rule and month, reconciled with the daily table."""
    return audits.audit_cleaning_rules(inputs.load_raw_lines(spark, data_dir))


def return_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between return signals: invoice prefix, quantity sign, value sign and point-of-sale flag."""
    return audits.audit_return_signals(inputs.clean(spark, data_dir))


def clipping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of clipping per feature and window, and flag features that become constant."""
    return profiles.clipping_impact(inputs.load_unclipped_features(spark, data_dir))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each unclipped feature separately for churned and retained customers."""
    return profiles.profile_by_label(inputs.load_unclipped_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the clipped features and the churn label."""
    return profiles.feature_correlations(
        inputs.load_clipped_features_lazy(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each clipped feature's distribution drift between consecutive windows."""
    return profiles.feature_drift(inputs.load_clipped_features(spark, data_dir))


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each window's active customers by period, returning customers and anchor dates."""
    return labels.window_activity(*inputs.load_totals_and_calendar(spark, data_dir))


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and revenue from churned customers by window and country."""
    return labels.churn_by_country(*inputs.load_totals_and_calendar(spark, data_dir))


def churn_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each window's churn rate to the label's spending threshold."""
    return labels.threshold_sensitivity(
        churn_labels(*inputs.load_totals_and_calendar(spark, data_dir))
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training data size and churn rate across 16 pairs of observation and label period lengths."""
    return labels.window_length_sweep(inputs.totals(spark, data_dir))


def churn_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer transitions between new, retained, churned and inactive across consecutive windows."""
    totals, calendar = inputs.load_totals_and_calendar(spark, data_dir)
    return labels.churn_transitions(churn_labels(totals, calendar), calendar)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention for each cohort of first-time buyers over subsequent windows."""
    totals, calendar = inputs.load_totals_and_calendar(spark, data_dir)
    return labels.cohort_retention(churn_labels(totals, calendar), calendar)


def late_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published churn labels added, removed or flipped by late-arriving feed lines."""
    history_sums = materialize(aggregate_daily_sums(inputs.clean(spark, data_dir)))
    merged_sums = materialize(
        merge_daily_sums(
            history_sums,
            aggregate_daily_sums(
                deduplicate_feed(inputs.load_clean_feed(spark, data_dir))
            ),
        )
    )
    return labels.label_changes(
        drop_zero_net_days(history_sums), drop_zero_net_days(merged_sums)
    )


def repurchase_gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to repurchase, accounting for right-censored customers who have not bought again yet."""
    return customers.repurchase_gap_curve(inputs.totals(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers in the trailing 90 days for each date."""
    return customers.approx_active_customers(
        daily_totals(inputs.clean(spark, data_dir))
    )


def approx_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, product and invoice counts per observation period and country."""
    lines = inputs.clean(spark, data_dir)
    return customers.approx_window_reach(lines, window_calendar(daily_totals(lines)))
