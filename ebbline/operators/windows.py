"""Window calendars and the range joins that assign rows to windows.

A window is an observation period (``obs_ini`` to ``obs_end``) followed by a label period (``churn_ini`` to
``churn_end``), with inclusive bounds. A calendar's size depends only on the date range, not on the row
count, so it is always safe to broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import DEFAULT_CONFIG, ChurnConfig, validate_window_lengths
from ebbline.functions.lines import month_number
from ebbline.functions.sql import with_sql_columns, aliased_columns

CALENDAR_COLUMNS = ("window_id", "obs_ini", "obs_end", "churn_ini", "churn_end")
ANCHORS = ("obs_anchor", "label_anchor")

# A day only counts toward retention if more units were purchased than returned.
IS_PURCHASE = "items_net > 0"

_DATE_AGGREGATES = {
    "earliest": "min(invoice_date)",
    "latest": "max(invoice_date)",
    "active_dates": "collect_set(invoice_date)",
    "purchase_dates": f"collect_set(invoice_date) FILTER (WHERE {IS_PURCHASE})",
}
_ANCHORS = {
    "obs_anchor": "array_max(filter(active_dates, d -> d BETWEEN obs_ini AND obs_end))",
    "label_anchor": "array_max(filter(purchase_dates, d -> d BETWEEN churn_ini AND churn_end))",
}


def window_calendar(
    daily_df: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build consecutive windows from the earliest invoice date, keeping those with a complete label period.

    In addition to ``CALENDAR_COLUMNS``, each window has two anchor dates, computed across all customers: the
    last activity date in the observation period and the last purchase date in the label period.
    """
    window_lengths = [(config.obs_months, config.label_months)]
    return window_calendars(daily_df, window_lengths).drop("obs_months", "label_months")


def window_calendars(
    daily_df: DataFrame, window_lengths: Iterable[tuple[int, int]]
) -> DataFrame:
    """Build a ``window_calendar`` for each ``(obs_months, label_months)`` pair in a single pass."""
    length_structs = []
    for obs_months, label_months in window_lengths:
        validate_window_lengths(obs_months, label_months)
        length_structs.append(
            f"struct({obs_months} AS obs_months, {label_months} AS label_months)"
        )
    candidates_df = (
        daily_df.agg(*aliased_columns(_DATE_AGGREGATES))
        .selectExpr("*", f"inline(array({', '.join(length_structs)}))")
        .selectExpr(
            "*",
            "explode(sequence(1, int(months_between(latest, earliest) / obs_months) + 1)) AS window_id",
        )
        .selectExpr(
            "*", "add_months(earliest, (window_id - 1) * obs_months) AS nominal_start"
        )
    )
    # Each window starts relative to the previous one, so month-end clamping carries forward
    # (30 November, 28 February, 28 May). The start day of the month is therefore a running minimum.
    start_day = "min(day(nominal_start)) OVER (PARTITION BY obs_months, label_months ORDER BY window_id)"
    return (
        candidates_df.selectExpr(
            "*", f"date_add(trunc(nominal_start, 'month'), {start_day} - 1) AS obs_ini"
        )
        .selectExpr("*", "add_months(obs_ini, obs_months) AS churn_ini")
        .selectExpr(
            "*",
            "churn_ini - 1 AS obs_end",
            "add_months(churn_ini, label_months) - 1 AS churn_end",
        )
        .filter("churn_end <= latest")
        .select(
            "obs_months", "label_months", *CALENDAR_COLUMNS, *aliased_columns(_ANCHORS)
        )
    )


def current_window(
    daily_df: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a single-window calendar observed up to the latest invoice date, with an empty label period."""
    window_exprs = {
        "window_id": "1",
        "obs_ini": f"add_months(latest + 1, -{config.obs_months})",
        "obs_end": "latest",
        "churn_ini": "latest + 1",
        "churn_end": "latest",
        "obs_anchor": "latest",
        "label_anchor": "date(NULL)",
    }
    return daily_df.agg(F.max("invoice_date").alias("latest")).select(
        *aliased_columns(window_exprs)
    )


def month_end_calendar(
    daily_df: DataFrame, config: ChurnConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build overlapping windows, with yyyyMM IDs, for each month end that has a complete observation period.

    Windows are point-in-time as of the month end, so ``label_anchor`` is null. ``is_labelled`` indicates
    whether the label period is complete.
    """
    month_starts = "explode(sequence(trunc(earliest, 'month'), latest, INTERVAL 1 MONTH)) AS obs_ini"
    return (
        daily_df.agg(*aliased_columns(_DATE_AGGREGATES))
        .selectExpr("*", month_starts)
        .selectExpr("*", f"add_months(obs_ini, {config.obs_months}) AS churn_ini")
        .selectExpr(
            "*",
            "churn_ini - 1 AS obs_end",
            f"add_months(churn_ini, {config.label_months}) - 1 AS churn_end",
        )
        .filter("obs_ini >= earliest AND obs_end <= latest")
        .selectExpr(
            "*",
            f"{month_number('obs_end')} AS window_id",
            "churn_end <= latest AS is_labelled",
        )
        .select(
            *CALENDAR_COLUMNS,
            "is_labelled",
            *aliased_columns(_ANCHORS | {"label_anchor": "date(NULL)"}),
        )
    )


def join_observation_periods(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Inner join each row to the single window whose observation period contains its ``invoice_date``."""
    return join_periods(df, calendar_df, "obs_ini", "obs_end")


def join_label_periods(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Join purchase days to label periods. Periods may overlap, so a row appears once per matching window."""
    return join_periods(
        daily_df.filter(IS_PURCHASE), calendar_df, "churn_ini", "churn_end"
    )


def window_rows(
    daily_df: DataFrame, calendar_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute ``join_observation_periods`` and ``join_label_periods`` in one pass, distinguished by ``observed``.

    The output is partitioned by customer, with at most one row per customer, day and country in each window.
    Rows are shuffled once, before the join fans them out, so later per-customer steps need no further shuffle.
    Spark sizes partitions from the pre-join data, so set ``num_partitions`` if many windows overlap.
    """
    partitioned_df = (
        daily_df.repartition("customer_id")
        if num_partitions is None
        else daily_df.repartition(num_partitions, "customer_id")
    )
    joined_df = join_periods(partitioned_df, calendar_df, "obs_ini", "churn_end")
    return with_sql_columns(joined_df, {"observed": "invoice_date <= obs_end"}).filter(
        f"observed OR {IS_PURCHASE}"
    )


def estimate_max_window_rows(daily_df: DataFrame, calendar_df: DataFrame) -> int:
    """Return an upper bound on the row count of ``window_rows``, based on the row count per date."""
    joined_df = join_periods(
        daily_df.groupBy("invoice_date").count(), calendar_df, "obs_ini", "churn_end"
    )
    return joined_df.agg(F.sum("count")).first()[0] or 0


def join_periods(
    df: DataFrame, calendar_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Range join each row to the windows where ``invoice_date`` is between ``start_col`` and ``end_col``.

    Exploding each period into the 16-day blocks it overlaps provides an equi-join key for a hash join.
    """

    def block_expr(date_col: str) -> str:
        return f"shiftright(unix_date({date_col}), 4)"

    blocks_df = calendar_df.selectExpr(
        "*",
        f"explode(sequence({block_expr(start_col)}, {block_expr(end_col)})) AS block_no",
    )
    join_condition = F.expr(
        f"{block_expr('invoice_date')} = block_no AND invoice_date BETWEEN {start_col} AND {end_col}"
    )
    return df.join(F.broadcast(blocks_df), join_condition).drop("block_no")
