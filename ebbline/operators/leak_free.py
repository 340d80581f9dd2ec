"""Leakage-free features: they use no data after the observation period, and their definitions match their names."""

from pyspark.sql import DataFrame

from ebbline.config import DEFAULT_CONFIG, ChurnConfig
from ebbline.functions.numeric import ratio
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.operators.features import IS_BUYER, aggregate_customer_windows
from ebbline.operators.rollup import (
    HAS_NET_ACTIVITY,
    drop_zero_net_days,
    filter_keyed_lines,
    aggregate_daily_sums,
    count_product_lines,
)
from ebbline.operators.windows import join_observation_periods, window_calendar
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small
from ebbline.schemas import DAILY_KEYS, FEATURE_KEYS, LABEL

_PRODUCT_COUNTS = {
    "products_bought": "count_if(bought)",
    "products_returned": "count_if(NOT bought)",
}
_UNITS_RETURNED = "total_products_buys - total_products"
_FEATURES = {
    "products_bought": "coalesce(products_bought, 0)",
    "products_returned": "coalesce(products_returned, 0)",
    "units_bought": "total_products_buys",
    "units_returned": _UNITS_RETURNED,
    "unit_return_rate": ratio(_UNITS_RETURNED, "total_products_buys"),
    "days_since_last": "datediff(obs_end, last_date)",
    "tenure_days": "datediff(obs_end, first_date_ever)",
}


def leak_free_features(
    lines: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute distinct product counts, returned units, recency and tenure for each row of the feature table."""
    daily_sums = materialize(aggregate_daily_sums(lines))
    daily = drop_zero_net_days(daily_sums)
    calendar = materialize(window_calendar(daily, config))

    # Zero-net days are rare, so an anti join against them is much cheaper than joining to all the other days.
    zero_net_days = broadcast_if_small(
        daily_sums.filter(f"NOT ({HAS_NET_ACTIVITY})").select(*DAILY_KEYS)
    )
    observed_lines = join_observation_periods(filter_keyed_lines(lines), calendar).join(
        zero_net_days, list(DAILY_KEYS), "left_anti"
    )
    product_counts = (
        count_product_lines(observed_lines, FEATURE_KEYS)
        .groupBy(*FEATURE_KEYS)
        .agg(*aliased_columns(_PRODUCT_COUNTS))
    )

    # Observation periods cover the history without gaps, so a customer's first day lies in one of them.
    first_date_ever = {
        "first_date_ever": "min(first_date) OVER (PARTITION BY customer_id)"
    }
    buyers = with_sql_columns(
        aggregate_customer_windows(daily, calendar, config), first_date_ever
    ).filter(IS_BUYER)
    joined = buyers.join(product_counts.hint("merge"), list(FEATURE_KEYS), "left")
    return joined.select(*FEATURE_KEYS, *aliased_columns(_FEATURES), LABEL)
