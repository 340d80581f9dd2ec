"""Behavioural features and churn labels per customer and window.

``aggregate_customer_windows`` covers the observation and label periods of every window in one aggregation.
Features, labels and timing are projections of it, and Spark prunes the measures that a projection does not use.
A group holds at most one daily row per day and country, however many lines the customer has.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.numeric import population_stddev, ratio, ratio_or_zero
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.operators.windows import ANCHORS, window_rows
from ebbline.schemas import FEATURE_COLUMNS, FEATURE_KEYS, LABEL, LABEL_TYPES

_OBSERVATION_FILTER = "FILTER (WHERE observed)"
_LABEL_FILTER = "FILTER (WHERE NOT observed)"

_TOTALS = {
    "total_products": f"sum(items_net) {_OBSERVATION_FILTER}",
    "total_products_buys": f"sum(items_buy) {_OBSERVATION_FILTER}",
    "value_buys": f"sum(value_buy) {_OBSERVATION_FILTER}",
    "value_return": f"sum(value_return) {_OBSERVATION_FILTER}",
    "total_value_obs": f"sum(total_value) {_OBSERVATION_FILTER}",
    "total_value_std": population_stddev("if(observed, double(total_value), NULL)"),
    "first_date": f"min(invoice_date) {_OBSERVATION_FILTER}",
    "last_date": f"max(invoice_date) {_OBSERVATION_FILTER}",
    "active_days": f"size(collect_set(invoice_date) {_OBSERVATION_FILTER})",
    # The most frequent month number; ties resolve to the smallest.
    "month_frecuency": f"mode(month(invoice_date), true) {_OBSERVATION_FILTER}",
    "value_churn": f"coalesce(sum(total_value) {_LABEL_FILTER}, 0)",
    "was_observed": "bool_or(observed)",
    "came_back": "bool_or(NOT observed)",
}

# Despite their names, the last three count distinct daily values, including zero. Saved models were fitted
# on these definitions; ``leak_free`` provides the actual product and unit counts.
_COUNTS = {
    "invoices_buy": f"sum(invoices) {_OBSERVATION_FILTER}",
    "invoices_return": f"sum(invoices_canceled) {_OBSERVATION_FILTER}",
    "products_unique_buys": f"bigint(size(collect_set(unique_products_buy) {_OBSERVATION_FILTER}))",
    "total_products_return": f"bigint(size(collect_set(items_return) {_OBSERVATION_FILTER}))",
    "products_unique_return": f"bigint(size(collect_set(unique_products_return) {_OBSERVATION_FILTER}))",
}

_RECENCY = "datediff(obs_anchor, last_date)"
_TIMING = {
    "recency_days": _RECENCY,
    # This uses the label period, so it is unavailable at prediction time.
    "customer_longevity": "datediff(label_anchor, first_date)",
    # Gaps between consecutive dates sum to the full date range, so their mean needs no sort.
    "avg_days_between_purchases": (
        f"if(active_days > 1, int(datediff(last_date, first_date) DIV (active_days - 1)), {_RECENCY})"
    ),
}

_RATIOS = {
    "avg_invoice_buy": ratio_or_zero("value_buys", "invoices_buy"),
    "avg_invoice_return": ratio_or_zero("value_return", "invoices_return"),
    "return_rate": ratio("total_products_return", "total_products_buys"),
    "return_value_rate": ratio("value_return", "value_buys"),
}
_MONEY_AS_DOUBLE = {
    name: f"double({name})"
    for name in ("value_buys", "value_return", "total_value_obs")
}

# Churn is undefined for a customer who only returned goods in a window.
IS_BUYER = "total_products_buys > 0"


def churn_label_sql(threshold: float) -> str:
    """Build the label SQL: 1 if the customer was inactive, or spent at most ``threshold`` of their observed value.

    The threshold is applied as an integer ratio, so the comparison is exact. Inactivity in the label period is
    checked separately because the observed value may be negative.
    """
    fraction = Fraction(str(threshold))
    return f"int(NOT came_back OR value_churn * {fraction.denominator} <= total_value_obs * {fraction.numerator})"


def aggregate_customer_windows(
    daily: DataFrame, calendar: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute totals, timing and label for each customer active in either period of a window.

    ``daily`` needs only the columns of ``daily_totals``.
    """
    return _aggregate_windows(daily, calendar, _TOTALS, config)


def aggregate_buyer_windows(
    daily: DataFrame, calendar: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute all measures for each buying customer and window, keeping monetary totals as exact decimals."""
    return with_sql_columns(
        _aggregate_windows(daily, calendar, _TOTALS | _COUNTS, config).filter(IS_BUYER),
        _RATIOS,
    )


def churn_features(
    daily: DataFrame, calendar: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the feature table: 19 features and the churn label for each buying customer and window."""
    return with_sql_columns(
        aggregate_buyer_windows(daily, calendar, config), _MONEY_AS_DOUBLE
    ).select(*FEATURE_COLUMNS)


def churn_labels(
    daily: DataFrame, calendar: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the churn label for each buying customer and window, with the amounts it is derived from."""
    return (
        aggregate_customer_windows(daily, calendar, config)
        .filter(IS_BUYER)
        .select(*LABEL_TYPES)
    )


def purchase_timing(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return recency, longevity and average purchase interval for each buying customer and window."""
    buyers = aggregate_customer_windows(daily, calendar).filter(IS_BUYER)
    return buyers.select(
        *FEATURE_KEYS, "first_date", "last_date", "active_days", *_TIMING
    )


def _aggregate_windows(
    daily: DataFrame, calendar: DataFrame, measures: dict[str, str], config: ChurnConfig
) -> DataFrame:
    grouped = (
        window_rows(daily, calendar)
        .groupBy(*FEATURE_KEYS, "obs_end", *ANCHORS)
        .agg(*aliased_columns(measures))
    )
    return with_sql_columns(
        grouped, {**_TIMING, LABEL: churn_label_sql(config.churn_threshold)}
    )
