"""Per-group Tukey fences and outlier clipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import TUKEY_MULTIPLIER
from ebbline.functions.sql import (
    with_sql_columns,
    double_literal,
    aliased_columns,
    quote,
    text_literal,
)
from ebbline.plans.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    compute_group_sizes,
)
from ebbline.plans.sizing import broadcast_if_small
from ebbline.schemas import require_columns

_QUARTILES = (0.25, 0.75)

# Two fences, plus the offset and null flags of the struct that holds them.
_VALUES_PER_FENCE_PAIR = 4


def tukey_fences(
    df: DataFrame,
    columns: Sequence[str],
    group: str = "window_id",
    multiplier: float = TUKEY_MULTIPLIER,
) -> DataFrame:
    """Compute exact quartiles and fences, one row per group and column. The input is scanned more than once."""
    return _derive_fences(exact_quantiles(df, group, columns, _QUARTILES), multiplier)


def approx_tukey_fences(
    df: DataFrame,
    columns: Sequence[str],
    group: str = "window_id",
    multiplier: float = TUKEY_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``tukey_fences`` in a single pass, using quartiles with a rank error of at most ``rank_error``."""
    return _derive_fences(
        approximate_quantiles(df, group, columns, _QUARTILES, rank_error), multiplier
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    group: str = "window_id",
    multiplier: float = TUKEY_MULTIPLIER,
    suffix: str = "",
) -> DataFrame:
    """Cast each column to double and clip it to the exact Tukey fences of the row's group.

    No rows are dropped. Missing values stay missing, and rows with a null group are not clipped. With a
    ``suffix`` the clipped values become new columns. The input is scanned more than once, so materialize it
    first if it is expensive to compute.
    """
    require_columns(df, [group, *columns], "the table to clip")
    if not columns:
        return df
    group_sizes = compute_group_sizes(df, group)
    fences = _derive_fences(
        exact_quantiles(df, group, columns, _QUARTILES, group_sizes), multiplier
    )

    fence_map = F.expr(
        "map_from_entries(collect_list(struct(feature, struct(lower_fence, upper_fence)))) AS fences"
    )
    fence_array = F.expr(
        f"array({', '.join(f'fences[{text_literal(column)}]' for column in columns)}) AS _fences"
    )
    group_fences = (
        fences.groupBy(F.col(quote(group)).alias("_group"))
        .agg(fence_map)
        .select("_group", fence_array)
    )

    join_condition = F.expr(f"{quote(group)} = _group")
    fence_bytes = group_sizes.summary_bytes(_VALUES_PER_FENCE_PAIR * len(columns))
    joined = df.join(
        broadcast_if_small(group_fences, fence_bytes), join_condition, "left"
    )
    clipped_columns = {
        column + suffix: f"_clipped[{i}]" for i, column in enumerate(columns)
    }
    return with_sql_columns(
        with_sql_columns(joined, {"_clipped": _clip_sql(columns)}), clipped_columns
    ).drop("_group", "_fences", "_clipped")


def _derive_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    scaled_iqr = f"{double_literal(multiplier)} * (quantiles[1] - quantiles[0])"
    fences = {
        "q1": "quantiles[0]",
        "q3": "quantiles[1]",
        "lower_fence": f"quantiles[0] - {scaled_iqr}",
        "upper_fence": f"quantiles[1] + {scaled_iqr}",
    }
    return with_sql_columns(quartiles, fences).drop("quantiles")


def _clip_sql(columns: Sequence[str]) -> str:
    """Build the SQL that clips the columns to their fences and returns them as an array.

    ``greatest`` and ``least`` skip nulls, which is correct for a missing fence but not for a missing value.
    Spark orders NaN last, so one comparison detects both null and NaN. The columns are clipped as one array, since
    one expression per column makes the generated code too long for the JVM to JIT-compile.
    """
    values = ", ".join(f"double({quote(column)})" for column in columns)
    clipped_value = (
        "least(greatest(_value, _fences[_i].lower_fence), _fences[_i].upper_fence)"
    )
    return f"transform(array({values}), (_value, _i) -> if(_value < double('NaN'), {clipped_value}, NULL))"
