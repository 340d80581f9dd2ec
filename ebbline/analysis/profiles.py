"""Feature table profiling: clipping impact, per-class statistics, correlations and drift.

Each function scans its input more than once, so pass a stored or materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.analysis.correlations import pairwise_correlations
from ebbline.functions.numeric import population_stddev, mean, ratio
from ebbline.functions.sql import name_at, aliased_columns
from ebbline.operators.outliers import winsorize
from ebbline.plans.materialize import materialize
from ebbline.plans.ordered import running_totals
from ebbline.plans.quantiles import exact_quantiles
from ebbline.schemas import FEATURES, LABEL

# Differences within this tolerance are treated as rounding error, not clipping.
_TOLERANCE = "0.000001D"


def clipping_impact(features: DataFrame) -> DataFrame:
    """Report, per window and unclipped feature, how many values clipping changes and whether it becomes constant."""
    before_after_structs = ", ".join(
        f"struct(double({name}) AS before, {name}_clipped AS after)"
        for name in FEATURES
    )
    unpivoted = winsorize(features, FEATURES, suffix="_clipped").selectExpr(
        "window_id", f"posexplode(array({before_after_structs})) AS (slot, cell)"
    )
    varies_before = f"max(cell.before) - min(cell.before) > {_TOLERANCE}"
    varies_after = f"max(cell.after) - min(cell.after) > {_TOLERANCE}"
    agg_exprs = {
        "value_count": "count(cell.before)",
        "raised": f"count_if(cell.after - cell.before > {_TOLERANCE})",
        "lowered": f"count_if(cell.before - cell.after > {_TOLERANCE})",
        "mean_before": "avg(cell.before)",
        "mean_after": "avg(cell.after)",
        "flattened": f"({varies_before} AND NOT {varies_after}) IS TRUE",
    }
    impact = unpivoted.groupBy("window_id", "slot").agg(*aliased_columns(agg_exprs))
    return impact.select(
        "window_id", name_at(FEATURES, "slot").alias("feature"), *agg_exprs
    )


def profile_by_label(features: DataFrame) -> DataFrame:
    """Compute each feature's counts, moments, range and exact median, separately for churned and retained customers."""
    agg_exprs = {
        "value_count": "count(value)",
        "null_count": "count_if(value IS NULL)",
        "mean_value": mean("value"),
        "deviation": population_stddev("value"),
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    moments = (
        _unpivot_features(features, LABEL)
        .groupBy(LABEL, "slot")
        .agg(*aliased_columns(agg_exprs))
    )
    medians = exact_quantiles(features, LABEL, FEATURES, [0.5]).drop("value_count")
    return (
        moments.withColumn("feature", name_at(FEATURES, "slot"))
        .join(medians, ["feature", LABEL])
        .selectExpr(
            "feature",
            LABEL,
            *list(agg_exprs)[:-1],
            "quantiles[0] AS median_value",
            "max_value",
        )
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson correlations among the features and the label, using pairwise-complete observations."""
    correlations = pairwise_correlations(features, [*FEATURES, LABEL])
    return correlations.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """Measure each feature's drift from the previous window by mean shift and Wasserstein distance.

    The distance is the exact area between the two empirical CDFs, computed as running totals over
    the distinct values of both windows.
    """
    keys = ["window_id", "slot"]
    unpivoted = _unpivot_features(features, "window_id")

    # Emit each value twice, for comparison with both the previous window and the next.
    stack_expr = (
        "stack(2, window_id, true, window_id + 1, false) AS (window_id, is_current)"
    )
    stacked = unpivoted.filter("value IS NOT NULL").selectExpr(
        "slot", "value", stack_expr
    )
    count_aggs = {"newer": "count_if(is_current)", "older": "count_if(NOT is_current)"}
    cumulative_counts = running_totals(stacked, keys, "value", count_aggs)
    cdf_diff = f"abs({ratio('newer_so_far', 'newer_total')} - {ratio('older_so_far', 'older_total')})"
    distances = cumulative_counts.groupBy(keys).agg(
        F.expr(f"sum({cdf_diff} * coalesce(following.value - value, 0D)) AS distance")
    )

    moment_aggs = {
        "value_count": "count(value)",
        "center": mean("value"),
        "spread": population_stddev("value"),
    }
    moments = materialize(unpivoted.groupBy(keys).agg(*aliased_columns(moment_aggs)))
    previous_moments = moments.selectExpr(
        "window_id + 1 AS window_id",
        "slot",
        "struct(value_count, center, spread) AS previous",
    )
    drift_exprs = {
        "previous_count": "previous.value_count",
        "mean_shift": "center - previous.center",
        "distance": "distance",
        "relative_distance": ratio("distance", "previous.spread"),
    }
    joined = moments.join(previous_moments, keys).join(distances, keys, "left")
    return joined.select(
        "window_id",
        name_at(FEATURES, "slot").alias("feature"),
        "value_count",
        *aliased_columns(drift_exprs),
    )


def _unpivot_features(features: DataFrame, group_column: str) -> DataFrame:
    """Unpivot features to long format: the group column, the feature's index in ``FEATURES`` and its value."""
    values = ", ".join(f"double({name})" for name in FEATURES)
    return features.selectExpr(
        group_column, f"posexplode(array({values})) AS (slot, value)"
    )
