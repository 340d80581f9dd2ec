"""Per-group quantiles of multiple columns, for groups of any size.

Spark's ``percentile`` buffers a group's values in one task, so it is only used when groups are known to be
small. For larger groups, a sketch brackets each quantile, values outside the brackets are collapsed into
counts, and the few remaining values are ranked with bucketed running totals. Both strategies are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import as_measurement
from ebbline.functions.sql import (
    with_sql_columns,
    double_array,
    double_literal,
    name_at,
    aliased_columns,
    quote,
)
from ebbline.plans.ordered import running_totals
from ebbline.plans.sizing import BYTES_PER_VALUE, broadcast_if_small, size_in_bytes

MAX_VALUES_IN_MEMORY = 1_000_000

_BRACKET_ACCURACY = 1_000
_BRACKET_MARGIN = 3 / _BRACKET_ACCURACY


@dataclass(frozen=True)
class GroupSizes:
    """Group statistics: the number of groups, total key size in bytes, and row count of the largest group."""

    groups: int
    key_bytes: int
    largest: int

    def summary_bytes(self, values_per_group: int) -> int:
        """Estimate the size in bytes of a table with one key and ``values_per_group`` numeric values per group."""
        return self.key_bytes + self.groups * values_per_group * BYTES_PER_VALUE


def compute_group_sizes(table: DataFrame, group: str) -> GroupSizes:
    """Compute the group statistics used to choose a plan that fits in memory."""
    counts_df = _project_inputs(table, group, []).groupBy("group_key").count()
    num_groups, key_bytes, max_rows = counts_df.agg(
        F.count("*"), size_in_bytes(counts_df), F.max("count")
    ).first()
    return GroupSizes(num_groups, key_bytes, max_rows or 0)


def exact_quantiles(
    table: DataFrame,
    group: str,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, ignoring nulls, NaNs and rows with a null group key.

    The input is scanned more than once. Returns ``group``, ``feature`` (the input column name), ``value_count``
    and the ``quantiles`` array, which is null if there are no valid values.
    """
    group_sizes = group_sizes or compute_group_sizes(table, group)
    values = _project_inputs(table, group, columns)
    if group_sizes.largest * len(columns) <= MAX_VALUES_IN_MEMORY:
        quantiles_df = _aggregate_per_column(
            values, f"percentile({{}}, {double_array(probabilities)})"
        )
    else:
        quantiles_df = _interpolate_quantiles(
            _clamp_to_brackets(values, probabilities, group_sizes), probabilities
        )
    return _restore_names(quantiles_df, group, columns)


def approximate_quantiles(
    table: DataFrame,
    group: str,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass. Each estimate is a value within ``rank_error`` of the true rank."""
    agg_template = f"percentile_approx({{}}, {double_array(probabilities)}, {round(2 / rank_error)})"
    return _restore_names(
        _aggregate_per_column(_project_inputs(table, group, columns), agg_template),
        group,
        columns,
    )


def _project_inputs(table: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Select ``group_key`` and one ``value_<index>`` double per column, dropping rows with a null group key."""
    value_exprs = {
        f"value_{index}": as_measurement(column) for index, column in enumerate(columns)
    }
    return table.select(
        *aliased_columns({"group_key": quote(group), **value_exprs})
    ).filter("group_key IS NOT NULL")


def _restore_names(
    quantiles_df: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    feature = name_at(columns, "slot").alias("feature")
    return quantiles_df.select(
        F.col("group_key").alias(group), feature, "value_count", "quantiles"
    )


def _aggregate_per_column(values: DataFrame, agg_template: str) -> DataFrame:
    """Apply a quantile aggregate to every value column in one pass, returning one row per group and column."""
    result_structs = ", ".join(
        f"struct({index} AS slot, count({name}) AS value_count, {agg_template.format(name)} AS quantiles)"
        for index, name in enumerate(values.columns[1:])
    )
    aggregated_df = values.groupBy("group_key").agg(
        F.expr(f"array({result_structs}) AS results")
    )
    return aggregated_df.selectExpr("group_key", "inline(results)")


def _clamp_to_brackets(
    values: DataFrame, probabilities: Sequence[float], group_sizes: GroupSizes
) -> DataFrame:
    """Unpivot to one row per value, clamping values outside the quantile brackets to a bracket bound.

    Clamping preserves sort order and leaves values inside a bracket unchanged, so the quantiles are
    unaffected while cardinality drops to about 1%. Each bracket extends three times the sketch's error
    bound on either side, which covers both values adjacent to a quantile once the value count exceeds
    the sketch's accuracy parameter.
    """
    margins = (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    bound_probs = [
        min(1.0, max(0.0, p + margin))
        for p in sorted(probabilities)
        for margin in margins
    ]
    brackets_df = _aggregate_per_column(
        values,
        f"percentile_approx({{}}, {double_array(bound_probs)}, {_BRACKET_ACCURACY})",
    )
    clamp_cases = " ".join(
        f"WHEN value >= quantiles[{lower_index}] THEN least(value, quantiles[{lower_index + 1}])"
        for lower_index in reversed(range(0, len(bound_probs), 2))
    )
    passthrough_case = (
        f"WHEN value IS NULL OR value_count <= {_BRACKET_ACCURACY} THEN value"
    )
    columns = values.columns[1:]
    unpivoted_df = values.selectExpr(
        "group_key", f"posexplode(array({', '.join(columns)})) AS (slot, value)"
    )
    bracket_bytes = len(columns) * group_sizes.summary_bytes(
        len(bound_probs) + len(brackets_df.columns)
    )
    return unpivoted_df.join(
        broadcast_if_small(brackets_df, bracket_bytes), ["group_key", "slot"]
    ).selectExpr(
        "group_key",
        "slot",
        f"CASE {passthrough_case} {clamp_cases} ELSE quantiles[0] END AS value",
    )


def _interpolate_quantiles(
    unpivoted_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Compute each quantile by linear interpolation between the two values adjacent to its position."""
    group_cols = ["group_key", "slot"]
    # Keep nulls as zero-weight rows so that an all-null series still produces an output row.
    weighted_df = with_sql_columns(
        unpivoted_df, {"value": "coalesce(value, 0D)", "present": "value IS NOT NULL"}
    )
    ranked_df = running_totals(
        weighted_df, group_cols, "value", {"copies": "count_if(present)"}
    )

    quantile_exprs = []
    for p in probabilities:
        position = f"{double_literal(p)} * (copies_total - 1)"
        lower = f"min(value) FILTER (WHERE copies_so_far > floor({position}))"
        upper = f"min(value) FILTER (WHERE copies_so_far > ceil({position}))"
        interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
        quantile_exprs.append(f"if({lower} = {upper}, {lower}, {interpolated})")
    agg_expr = F.expr(
        f"if(copies_total > 0, array({', '.join(quantile_exprs)}), NULL) AS quantiles"
    )
    return (
        ranked_df.groupBy(*group_cols, "copies_total")
        .agg(agg_expr)
        .withColumnRenamed("copies_total", "value_count")
    )
