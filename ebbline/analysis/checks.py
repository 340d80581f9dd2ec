"""Data-quality checks on every stage from raw lines to clipped features."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.sql import aliased_columns, text_literal
from ebbline.operators.cleaning import clean_lines
from ebbline.operators.feature_table import clip_features
from ebbline.operators.features import churn_features
from ebbline.operators.rollup import drop_zero_net_days, aggregate_daily
from ebbline.operators.windows import window_calendar
from ebbline.plans.materialize import materialize
from ebbline.schemas import (
    CLEAN_TYPES,
    DAILY_COLUMNS,
    FEATURE_COLUMNS,
    LINE_COLUMNS,
    require_columns,
    require_types,
)

# Each check is a SQL aggregate expression that counts violations.
_NOT_EMPTY_CHECK = {"not_empty": "bigint(count(*) = 0)"}
_LINE_CHECKS = {
    "customer_present": "count_if(customer_id IS NULL OR isnan(try_cast(customer_id AS DOUBLE)))",
    "date_present": "count_if(invoice_date IS NULL)",
    "country_present": "count_if(country IS NULL)",
    "invoice_present": "count_if(invoice_no IS NULL)",
}
_DAY_CHECKS = {
    "items_net_nonzero": "count_if(items_net = 0)",
    "total_value_nonzero": "count_if(total_value = 0)",
}
_WINDOW_CHECK = {"window_from_one": "count_if((window_id >= 1) IS NOT TRUE)"}
_LABEL_CHECK = {"label_binary": "count_if((churn IN (0, 1)) IS NOT TRUE)"}


def check_stages(raw: DataFrame, config: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return one row per stage and check with its ``violations`` count. Failed checks are reported, not raised.

    Raises:
        SchemaError: If a stage is missing a column or has a column of the wrong type.
    """
    clean = clean_lines(raw, config.excluded_descriptions)
    require_types(clean, CLEAN_TYPES, "the clean stage")
    grouped = materialize(aggregate_daily(clean))
    daily = drop_zero_net_days(grouped)
    features = materialize(
        churn_features(daily, window_calendar(daily, config), config)
    )
    row_count_check = {"same_rows": f"abs(count(*) - {features.count()})"}
    reports = [
        check_stage("raw", raw, LINE_COLUMNS, _LINE_CHECKS),
        check_stage("clean", clean, LINE_COLUMNS, _LINE_CHECKS),
        check_stage("grouped", grouped, DAILY_COLUMNS, _DAY_CHECKS),
        check_stage("daily", daily, DAILY_COLUMNS, _DAY_CHECKS),
        check_stage(
            "features", features, FEATURE_COLUMNS, _WINDOW_CHECK | _LABEL_CHECK
        ),
        check_stage(
            "clipped",
            clip_features(features, config),
            FEATURE_COLUMNS,
            _LABEL_CHECK | row_count_check,
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def check_stage(
    stage: str,
    df: DataFrame,
    required_columns: Sequence[str],
    checks: Mapping[str, str],
) -> DataFrame:
    """Validate required columns, then count violations of ``not_empty`` and all ``checks`` in a single pass."""
    require_columns(df, required_columns, f"the {stage} stage")
    checks = {**_NOT_EMPTY_CHECK, **checks}
    violation_counts = df.agg(
        *aliased_columns(
            {"stage": text_literal(stage), "row_count": "count(*)", **checks}
        )
    )
    report = violation_counts.unpivot(
        ["stage", "row_count"], list(checks), "check_name", "violations"
    )
    return report.selectExpr(
        "stage", "check_name", "row_count", "violations", "violations = 0 AS passed"
    )
