"""Queries that expose individual steps of the main job, for tracing how a value is derived."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.lines import IS_CANCELLATION
from ebbline.functions.sql import with_sql_columns, name_at
from ebbline.models import training_set
from ebbline.models.preparation import FEATURE_VECTOR, IndicatorEncoder, model_inputs
from ebbline.operators import cleaning, features, rollup, windows
from ebbline.plans.materialize import materialize
from ebbline.queries import inputs
from ebbline.queries.inputs import empty_on_insufficient_data
from ebbline.schemas import DAILY_KEYS, FEATURE_KEYS, FEATURES, LABEL, MONTH_FEATURE

_WINDOW_DAY_COLUMNS = ("window_id", *DAILY_KEYS, "items_net", "total_value")


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each raw line's sale timestamp to a date."""
    return cleaning.normalize_date(inputs.load_raw_lines(spark, data_dir))


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines without a customer ID."""
    return cleaning.drop_anonymous(inputs.load_raw_lines(spark, data_dir))


def canonical_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw line's customer ID to a string, or null for guests."""
    return cleaning.canonical_customer_id(inputs.load_raw_lines(spark, data_dir))


def exclude_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter manual entries, discounts and test products out of the raw lines."""
    return cleaning.exclude_descriptions(inputs.load_raw_lines(spark, data_dir))


def cancellation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_cancellation`` to clean lines based on the invoice number, ignoring the point-of-sale flag."""
    return with_sql_columns(
        inputs.clean(spark, data_dir), {"is_cancellation": IS_CANCELLATION}
    )


def data_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month of the clean lines."""
    return cleaning.data_period(inputs.clean(spark, data_dir))


def daily_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices and cancellations per customer, day and country, including zero-net days."""
    return rollup.aggregate_daily(inputs.clean(spark, data_dir)).select(
        *DAILY_KEYS, "invoices", "invoices_canceled"
    )


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products purchased and returned per customer, day and country, including zero-net days."""
    daily_df = rollup.aggregate_daily(inputs.clean(spark, data_dir))
    return daily_df.select(*DAILY_KEYS, "unique_products_buy", "unique_products_return")


def daily_item_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchased, returned and net units per customer, day and country, including zero-net days."""
    return rollup.aggregate_daily_sums(inputs.clean(spark, data_dir)).select(
        *DAILY_KEYS, "items_buy", "items_return", "items_net"
    )


def daily_value_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchased, returned and net value per customer, day and country, including zero-net days."""
    daily_df = rollup.aggregate_daily_sums(inputs.clean(spark, data_dir))
    return daily_df.select(*DAILY_KEYS, "value_buy", "value_return", "total_value")


def drop_zero_net_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop zero-net days and return the net units and net value of the remaining daily rows."""
    return rollup.daily_totals(inputs.clean(spark, data_dir)).select(
        *DAILY_KEYS, "items_net", "total_value"
    )


def observation_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily rows to the window whose observation period contains them."""
    return windows.join_observation_periods(
        *inputs.load_totals_and_calendar(spark, data_dir)
    ).select(*_WINDOW_DAY_COLUMNS)


def label_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchase days to each window whose label period contains them."""
    return windows.join_label_periods(
        *inputs.load_totals_and_calendar(spark, data_dir)
    ).select(*_WINDOW_DAY_COLUMNS)


def window_anchor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's anchors for time-based features: its last observed date and last purchase date."""
    calendar = windows.window_calendar(
        rollup.daily_totals(inputs.clean(spark, data_dir))
    )
    return calendar.select("window_id", *windows.ANCHORS)


def window_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's distinct customers with activity flags for the observation and label periods."""
    return _load_customer_windows(spark, data_dir).select(
        *FEATURE_KEYS, "was_observed", "came_back"
    )


def repurchase_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each observed customer, including return-only customers, purchased in the label period."""
    return (
        _load_customer_windows(spark, data_dir)
        .filter("was_observed")
        .select(*FEATURE_KEYS, "came_back")
    )


def future_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed customer's spend in the label period, or 0 if they made no purchase."""
    return (
        _load_customer_windows(spark, data_dir)
        .filter("was_observed")
        .select(*FEATURE_KEYS, "value_churn")
    )


def drop_return_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-windows whose purchases qualify them for a feature row, with the units purchased."""
    return _select_buyer_totals(spark, data_dir, "total_products_buys")


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchased units, purchase value and invoice count per customer and window."""
    return _select_buyer_measures(
        spark, data_dir, "total_products_buys", "value_buys", "invoices_buy"
    )


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returned value and cancellation count per customer and window."""
    return _select_buyer_measures(spark, data_dir, "value_return", "invoices_return")


def net_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net units and net value per customer and window."""
    return _select_buyer_totals(spark, data_dir, "total_products", "total_value_obs")


def distinct_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three features that count distinct daily values per customer and window."""
    return _select_buyer_measures(
        spark,
        data_dir,
        "products_unique_buys",
        "total_products_return",
        "products_unique_return",
    )


def value_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of daily value per customer and window."""
    return _select_buyer_totals(spark, data_dir, "total_value_std")


def modal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most daily rows per customer and window, breaking ties by lowest month number."""
    return _select_buyer_totals(spark, data_dir, MONTH_FEATURE)


def average_invoice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean invoice value and mean cancellation value per customer and window."""
    return _select_buyer_measures(
        spark, data_dir, "avg_invoice_buy", "avg_invoice_return"
    )


def return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return-to-purchase ratios per customer and window."""
    return _select_buyer_measures(spark, data_dir, "return_rate", "return_value_rate")


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each customer's last observed date to the window's observation anchor."""
    return _select_buyer_totals(
        spark, data_dir, "last_date", "obs_anchor", "recency_days"
    )


def longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each customer's first observed date to the window's label anchor."""
    return _select_buyer_totals(
        spark, data_dir, "first_date", "label_anchor", "customer_longevity"
    )


def purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of whole days between active dates per customer and window."""
    return _select_buyer_totals(
        spark, data_dir, "active_days", "avg_days_between_purchases"
    )


def feature_target_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clipped features and the label, excluding identifier columns."""
    return inputs.load_clipped_features_lazy(spark, data_dir).select(*FEATURES, LABEL)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled customer-window to the training, validation or test split."""
    labels = materialize(
        features.churn_labels(*inputs.load_totals_and_calendar(spark, data_dir))
    )
    return training_set.temporal_split(labels).select(
        *FEATURE_KEYS, "split_name", LABEL
    )


def one_hot_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the clipped month, with one indicator per distinct value in ascending order."""
    clipped_df = inputs.load_clipped_features(spark, data_dir)
    encoder = IndicatorEncoder().fit(clipped_df)
    month_flags = F.array(*encoder.indicators).cast("array<double>")
    return encoder.transform(clipped_df).select(
        *FEATURE_KEYS, month_flags.alias("month_flags")
    )


@empty_on_insufficient_data("customer_id string, window_id int, features array<double>")
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the unscaled model inputs: numeric features, then indicators for the months seen in training."""
    time_split = training_set.TimeSplit.of(
        inputs.load_clipped_features(spark, data_dir)
    )
    encoder = IndicatorEncoder().fit(time_split.split(training_set.TRAIN))
    return encoder.transform(time_split.rows).select(
        *FEATURE_KEYS, F.array(*model_inputs(encoder)).alias(FEATURE_VECTOR)
    )


@empty_on_insufficient_data(
    "customer_id string, window_id int, feature string, scaled_value double"
)
def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled model inputs in long format, one row per customer, window and feature name."""
    training = inputs.load_training_set(spark, data_dir)
    elements = F.posexplode(vector_to_array(FEATURE_VECTOR)).alias(
        "slot", "scaled_value"
    )
    exploded_df = training.split(*training_set.SPLITS).select(*FEATURE_KEYS, elements)
    return exploded_df.select(
        *FEATURE_KEYS,
        name_at(training.preparation.inputs, "slot").alias("feature"),
        "scaled_value"
    )


def _load_customer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.aggregate_customer_windows(
        *inputs.load_totals_and_calendar(spark, data_dir)
    )


def _select_buyer_totals(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Select buyer aggregates that depend only on daily units and value."""
    return (
        _load_customer_windows(spark, data_dir)
        .filter(features.IS_BUYER)
        .select(*FEATURE_KEYS, *columns)
    )


def _select_buyer_measures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Select buyer aggregates that also depend on daily invoice or product counts."""
    return features.aggregate_buyer_windows(
        *inputs.load_daily_and_calendar(spark, data_dir)
    ).select(*FEATURE_KEYS, *columns)
