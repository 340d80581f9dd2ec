"""Churn label reports: churn breakdowns and sensitivity to the label definition.

These functions scan the output of ``daily_totals`` more than once, so pass a stored or materialized table.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.numeric import ratio
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.operators.features import (
    IS_BUYER,
    churn_labels,
    churn_label_sql,
    aggregate_customer_windows,
)
from ebbline.operators.windows import (
    ANCHORS,
    estimate_max_window_rows,
    join_observation_periods,
    window_calendar,
    window_calendars,
    window_rows,
)
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import estimate_aggregation_tasks
from ebbline.schemas import FEATURE_KEYS

_CHURN_COUNTS = {"customers": "count(*)", "churned": "count_if(churn = 1)"}
_CHURN_RATE = f"{ratio('churned', 'customers')} AS churn_rate"


def window_activity(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each window's customers active in each period, in both and in only one, and add the two anchor dates."""
    agg_exprs = {
        "observed_customers": "count_if(was_observed)",
        "label_customers": "count_if(came_back)",
        "returning_customers": "count_if(was_observed AND came_back)",
        "absent_customers": "count_if(NOT came_back)",
        "unobserved_customers": "count_if(NOT was_observed)",
    }
    activity = (
        aggregate_customer_windows(daily, calendar)
        .groupBy("window_id")
        .agg(*aliased_columns(agg_exprs))
    )
    return (
        calendar.join(activity, "window_id", "left")
        .fillna(0, list(agg_exprs))
        .select("window_id", *agg_exprs, *ANCHORS)
    )


def churn_by_country(
    daily: DataFrame, calendar: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute churn and churned revenue per window and country, assigning customers to their highest-spend country."""
    primary_countries = (
        join_observation_periods(daily, calendar)
        .repartition(*FEATURE_KEYS)
        .groupBy(*FEATURE_KEYS, "country")
        .agg(F.sum("value_buy").alias("bought"))
        .groupBy(*FEATURE_KEYS)
        .agg(F.expr("min_by(country, struct(-bought, country)) AS country"))
    )
    revenue_aggs = {
        "observed_value": "sum(total_value_obs)",
        "churned_value": "sum(if(churn = 1, total_value_obs, 0))",
    }
    return (
        churn_labels(daily, calendar, config)
        .join(primary_countries.hint("merge"), list(FEATURE_KEYS))
        .groupBy("window_id", "country")
        .agg(*aliased_columns(_CHURN_COUNTS | revenue_aggs))
        .selectExpr("window_id", "country", *_CHURN_COUNTS, _CHURN_RATE, *revenue_aggs)
    )


def threshold_sensitivity(labels: DataFrame) -> DataFrame:
    """Compute each window's churn rate for spending thresholds from 0.0 to 1.0 in steps of 0.1."""
    thresholds = [f"{tenths / 10:.1f}" for tenths in range(11)]
    threshold_structs = ", ".join(
        f"struct(CAST({threshold} AS DECIMAL(2,1)) AS threshold,"
        f" count_if(came_back AND {churn_label_sql(float(threshold))} = 1) AS under_threshold)"
        for threshold in thresholds
    )
    agg_exprs = {
        "customers": "count(*)",
        "absent": "count_if(NOT came_back)",
        "under_each": f"array({threshold_structs})",
    }
    return (
        labels.groupBy("window_id")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr("*", "inline(under_each)")
        .selectExpr(
            "window_id",
            "threshold",
            "customers",
            "absent",
            "under_threshold",
            "(absent + under_threshold) / customers AS churn_rate",
        )
    )


def window_length_sweep(
    daily: DataFrame,
    lengths: Sequence[int] = (1, 2, 3, 6),
    config: ChurnConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute each window's customer count and churn rate for every combination of observation and label length.

    Observation periods do not depend on the label length, so each is aggregated once, through the end of its
    longest label period, with one sum of label-period value per length. A daily row belongs to many of these
    periods, so the task count is based on the row count after this fan-out.
    """
    calendars = materialize(
        window_calendars(daily, product(lengths, lengths)).drop(*ANCHORS)
    )
    period_keys = ["obs_months", "window_id"]
    longest_windows = calendars.groupBy(*period_keys, "obs_ini", "obs_end").agg(
        F.max("churn_end").alias("churn_end"),
        *aliased_columns(
            {
                f"end_{n}": f"max(churn_end) FILTER (WHERE label_months = {n})"
                for n in lengths
            }
        ),
    )
    agg_exprs = {
        "total_products_buys": "sum(items_buy) FILTER (WHERE observed)",
        "total_value_obs": "sum(total_value) FILTER (WHERE observed)",
        **{
            f"value_{n}": f"sum(total_value) FILTER (WHERE NOT observed AND invoice_date <= end_{n})"
            for n in lengths
        },
    }
    num_tasks = estimate_aggregation_tasks(
        daily.sparkSession, estimate_max_window_rows(daily, longest_windows)
    )
    buyers = (
        window_rows(daily, longest_windows, num_tasks)
        .groupBy("customer_id", *period_keys)
        .agg(*aliased_columns(agg_exprs))
        .filter(IS_BUYER)
    )

    stack_args = ", ".join(f"{n}, value_{n} IS NOT NULL, value_{n}" for n in lengths)
    labels = buyers.selectExpr(
        "*",
        f"stack({len(lengths)}, {stack_args}) AS (label_months, came_back, value_churn)",
    )
    keys = ["obs_months", "label_months", "window_id"]
    counts = (
        with_sql_columns(labels, {"churn": churn_label_sql(config.churn_threshold)})
        .groupBy(keys)
        .agg(*aliased_columns(_CHURN_COUNTS))
    )
    all_windows = calendars.join(counts, keys, "left").fillna(0, list(_CHURN_COUNTS))
    return all_windows.selectExpr(
        *keys, "obs_ini", "churn_end", *_CHURN_COUNTS, _CHURN_RATE
    )


def churn_transitions(labels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count customer state transitions (new, retained, churned, inactive) between consecutive windows."""

    def state_sql(window_expr: str) -> str:
        return f"""CASE
            WHEN {window_expr} < first_window THEN 'new'
            WHEN history[{window_expr}] = 0 THEN 'retained'
            WHEN history[{window_expr}] = 1 THEN 'churned'
            ELSE 'inactive'
        END"""

    history_aggs = {
        "first_window": "min(window_id)",
        "history": "map_from_entries(collect_list(struct(window_id, churn)))",
    }
    transitions = (
        labels.groupBy("customer_id")
        .agg(*aliased_columns(history_aggs))
        .transform(_explode_windows_from, "first_window", calendar)
        .filter("window_id >= 2")
        .groupBy(
            "window_id",
            *aliased_columns(
                {
                    "from_state": state_sql("window_id - 1"),
                    "to_state": state_sql("window_id"),
                }
            ),
        )
        .agg(F.count("*").alias("customers"))
    )
    return with_sql_columns(
        transitions,
        {
            "share": "customers / sum(customers) OVER (PARTITION BY window_id, from_state)"
        },
    )


def cohort_retention(labels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute customer retention and revenue for each cohort of first-time buyers, from its first window onward."""
    keys = ["cohort_window", "window_id"]
    agg_exprs = {
        "active_customers": "count(*)",
        "churned": "count_if(churn = 1)",
        "observed_value": "sum(total_value_obs)",
    }
    with_cohort = with_sql_columns(
        labels, {"cohort_window": "min(window_id) OVER (PARTITION BY customer_id)"}
    )
    activity = materialize(with_cohort.groupBy(keys).agg(*aliased_columns(agg_exprs)))
    cohorts = activity.filter("window_id = cohort_window").selectExpr(
        "cohort_window", "active_customers AS cohort_size"
    )
    cohort_windows = _explode_windows_from(cohorts, "cohort_window", calendar).join(
        activity, keys, "left"
    )
    return with_sql_columns(
        cohort_windows, {name: f"coalesce({name}, 0)" for name in agg_exprs}
    ).selectExpr(
        *keys,
        "cohort_size",
        "active_customers",
        "churned",
        "active_customers / cohort_size AS retention",
        "observed_value",
    )


def label_changes(
    old_daily: DataFrame, new_daily: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the labels added, removed or flipped by ``new_daily``, limited to the windows in ``old_daily``."""

    def build_prefixed_labels(
        daily: DataFrame, calendar: DataFrame, prefix: str
    ) -> DataFrame:
        labels = churn_labels(daily, calendar, config)
        return labels.selectExpr(
            *FEATURE_KEYS,
            f"churn AS {prefix}_churn",
            f"value_churn AS {prefix}_value_churn",
        )

    old_calendar = window_calendar(old_daily, config)
    new_calendar = window_calendar(new_daily, config).filter(
        F.col("window_id") <= old_calendar.count()
    )
    change_type = "CASE WHEN old_churn IS NULL THEN 'added' WHEN new_churn IS NULL THEN 'removed' ELSE 'flipped' END"
    return (
        build_prefixed_labels(old_daily, old_calendar, "old")
        .join(
            build_prefixed_labels(new_daily, new_calendar, "new"),
            list(FEATURE_KEYS),
            "full",
        )
        .filter("old_churn IS DISTINCT FROM new_churn")
        .selectExpr(
            *FEATURE_KEYS,
            f"{change_type} AS change_type",
            "old_churn",
            "new_churn",
            "old_value_churn",
            "new_value_churn",
        )
    )


def _explode_windows_from(
    rows: DataFrame, first: str, calendar: DataFrame
) -> DataFrame:
    """Explode each row into one row per ``window_id``, from column ``first`` through the calendar's last window."""
    return rows.withColumn(
        "window_id", F.explode(F.sequence(first, F.lit(calendar.count())))
    )
