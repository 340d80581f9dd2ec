"""Aggregation of clean lines to one row per customer, day and country.

Returns are identified in three independent ways: invoices by their prefix, units by the sign of the
quantity and monetary amounts by the sign of the price. Returned amounts stay negative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.lines import IS_CANCELLATION
from ebbline.functions.sql import with_sql_columns, aliased_columns
from ebbline.schemas import (
    DAILY_COLUMNS,
    DAILY_KEYS,
    LINE_TYPES,
    MONEY_SUM_TYPE,
    require_columns,
)

ROLLUP_INPUTS = (*DAILY_KEYS, "invoice_no", "stock_code", "quantity", "total_price")

HAS_DAILY_KEY = " AND ".join(f"{key} IS NOT NULL" for key in DAILY_KEYS)
HAS_NET_ACTIVITY = "items_net != 0 AND total_value != 0"

# greatest and least skip nulls, so a missing amount adds 0 and no sum is ever null.
_ITEM_SUMS = {
    "items_buy": "sum(greatest(quantity, 0))",
    "items_return": "sum(least(quantity, 0))",
}
_SIGNED_SUMS = {
    **_ITEM_SUMS,
    "value_buy": "sum(greatest(total_price, 0))",
    "value_return": "sum(least(total_price, 0))",
}
_MERGE_SUMS = {name: f"sum({name})" for name in _SIGNED_SUMS}
_NET_SUMS = {
    "items_net": "items_buy + items_return",
    "value_buy": f"CAST(value_buy AS {MONEY_SUM_TYPE})",
    "value_return": f"CAST(value_return AS {MONEY_SUM_TYPE})",
    "total_value": f"CAST(value_buy + value_return AS {MONEY_SUM_TYPE})",
}

# Decimal sums are stored as bytes and deserialized for every row, so multi-stage aggregations sum money as integer
# ten-thousandths, with the high and low bits summed separately. Neither sum overflows within eight billion lines.
_SCALED_PRICE = "bigint(total_price * 10000)"
_LOW_BITS = 30
_SIGNED_SCALED_VALUES = {
    "value_buy": "greatest(ticks, 0)",
    "value_return": "least(ticks, 0)",
}
_SCALED_VALUE_SUMS = {
    **{
        f"{name}_high": f"sum(shiftright({expr}, {_LOW_BITS}))"
        for name, expr in _SIGNED_SCALED_VALUES.items()
    },
    **{
        f"{name}_low": f"sum({expr} & {2**_LOW_BITS - 1})"
        for name, expr in _SIGNED_SCALED_VALUES.items()
    },
}
_MONEY_FROM_SCALED_SUMS = {
    name: f"(CAST({name}_high AS DECIMAL(19,0)) * {2**_LOW_BITS} + {name}_low) * 0.0001BD"
    for name in _SIGNED_SCALED_VALUES
}

_INVOICE_COUNTS = {
    "invoices": f"count_if(NOT {IS_CANCELLATION})",
    "invoices_canceled": f"count_if({IS_CANCELLATION})",
}
_PRODUCT_LINE_COUNTS = {
    "unique_products_buy": "count(stock_code) FILTER (WHERE quantity > 0)",
    "unique_products_return": "count(stock_code) FILTER (WHERE quantity < 0)",
}
_DUPLICATE_ADJUSTMENTS = {
    "unique_products_buy": "if(bought, 1 - lines, 0)",
    "unique_products_return": "if(bought, 0, 1 - lines)",
}


def daily_rollup(lines: DataFrame) -> DataFrame:
    """Build the daily table of invoices, products, units and value, excluding days that net to zero."""
    return drop_zero_net_days(aggregate_daily(lines))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Return the rows of ``daily_rollup`` with only the unit and value measures.

    This takes one shuffle and is sufficient for calendars and labels.
    """
    return drop_zero_net_days(aggregate_daily_sums(lines))


def drop_zero_net_days(daily: DataFrame) -> DataFrame:
    """Keep a day only if both its net units and its net value are non-zero."""
    return daily.filter(HAS_NET_ACTIVITY)


def aggregate_daily_sums(lines: DataFrame) -> DataFrame:
    """Sum purchased, returned and net units and value per customer, day and country."""
    return with_sql_columns(
        filter_keyed_lines(lines)
        .groupBy(*DAILY_KEYS)
        .agg(*aliased_columns(_SIGNED_SUMS)),
        _NET_SUMS,
    )


def merge_daily_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``aggregate_daily_sums`` results into the daily sums of their combined lines."""
    return with_sql_columns(
        left.unionByName(right).groupBy(*DAILY_KEYS).agg(*aliased_columns(_MERGE_SUMS)),
        _NET_SUMS,
    )


def aggregate_daily(lines: DataFrame) -> DataFrame:
    """Compute all daily measures per customer, day and country, including zero-net days."""
    return _compute_daily_measures(filter_keyed_lines(lines))


def aggregate_daily_with_null_keys(lines: DataFrame) -> DataFrame:
    """Like ``aggregate_daily``, but also group lines with a null customer or country, so every date is kept."""
    return _compute_daily_measures(
        _cast_price_to_decimal(lines).filter("invoice_date IS NOT NULL")
    )


def date_summary(lines: DataFrame) -> DataFrame:
    """Return the maximum ``items_net`` and ``items_buy`` per date of the daily table, enough to build calendars."""
    max_exprs = {name: f"max({name})" for name in ("items_net", "items_buy")}
    return daily_totals(lines).groupBy("invoice_date").agg(*aliased_columns(max_exprs))


def _compute_daily_measures(lines: DataFrame) -> DataFrame:
    """Compute the daily measures from lines whose prices are already decimals.

    Lines are pre-aggregated by daily key and invoice, and by daily key and product. This spreads a skewed
    customer across all tasks, and no task builds a set of their invoices. A day's distinct product count is its
    product line count minus duplicates, so only duplicated products go through the second shuffle.
    """
    partial_aggs = _ITEM_SUMS | _SCALED_VALUE_SUMS | _PRODUCT_LINE_COUNTS
    invoices = (
        with_sql_columns(lines, {"ticks": _SCALED_PRICE})
        .groupBy(*DAILY_KEYS, "invoice_no")
        .agg(*aliased_columns(partial_aggs))
    )
    duplicate_adjustments = (
        count_product_lines(lines, DAILY_KEYS)
        .filter("lines > 1")
        .select(*DAILY_KEYS, *aliased_columns(_DUPLICATE_ADJUSTMENTS))
    )
    final_aggs = _INVOICE_COUNTS | {name: f"sum({name})" for name in partial_aggs}
    daily = (
        invoices.unionByName(duplicate_adjustments, allowMissingColumns=True)
        .groupBy(*DAILY_KEYS)
        .agg(*aliased_columns(final_aggs))
    )
    return with_sql_columns(
        with_sql_columns(daily, _MONEY_FROM_SCALED_SUMS), _NET_SUMS
    ).select(*DAILY_COLUMNS)


def count_product_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``lines`` per key and product, separately for purchases (``bought``) and returns."""
    product_lines = lines.filter("quantity != 0 AND stock_code IS NOT NULL")
    return product_lines.groupBy(
        *keys, "stock_code", F.expr("quantity > 0 AS bought")
    ).agg(F.expr("count(*) AS lines"))


def filter_keyed_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines with a non-null customer, date and country, and cast their prices to decimal."""
    return _cast_price_to_decimal(lines).filter(HAS_DAILY_KEY)


def _cast_price_to_decimal(lines: DataFrame) -> DataFrame:
    require_columns(lines, ROLLUP_INPUTS, "the clean lines")
    return lines.withColumn(
        "total_price", F.col("total_price").cast(LINE_TYPES["total_price"])
    )
