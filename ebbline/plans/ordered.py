"""Top-N rows and running totals per group, without sorting an entire group in one task.

For running totals, values are split into range buckets of bounded size. Each bucket is summed independently,
then offset by the totals of the preceding buckets, computed from one summary row per bucket.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.config import SEED
from ebbline.functions.sql import aliased_columns
from ebbline.plans.materialize import materialize

BUCKET_COLUMN = "slice_no"
ROWS_PER_SLICE = 200_000
MAX_BUCKETS = 50_000
_SAMPLES_PER_BUCKET = 50


def top_n_per_group(
    table: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    size: int,
    rank: str,
) -> DataFrame:
    """Return the top ``size`` rows per group, with a 1-based row number in the column named by ``rank``.

    For small limits, Spark applies the limit to each input partition before the shuffle. For larger limits
    this function does so explicitly, so a group's task receives at most ``size`` rows per input partition.
    """

    def limit_per_group(rows: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return rows.withColumn(rank, row_number).filter(F.col(rank) <= size)

    if size > int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        table = limit_per_group(
            table.withColumn("_origin", F.spark_partition_id()), *group_cols, "_origin"
        ).drop("_origin")
    return limit_per_group(table, *group_cols)


def estimate_bucket_bounds(df: DataFrame, value: str) -> list[float]:
    """Estimate bounds that split a materialized DataFrame into buckets of about ``ROWS_PER_SLICE`` rows.

    Returns an empty list if one bucket is enough. As in range partitioning, the bounds are approximate:
    they affect load balancing but never the result.
    """
    row_count = df.count()
    num_buckets = min(math.ceil(row_count / ROWS_PER_SLICE), MAX_BUCKETS)
    if num_buckets <= 1:
        return []
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLES_PER_BUCKET * num_buckets / row_count), seed=SEED
    )
    bounds = sample_df.approxQuantile(
        value, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    return sorted({bound for bound in bounds if math.isfinite(bound)})


def with_range_bucket(df: DataFrame, value: str, bounds: Sequence[float]) -> DataFrame:
    """Add ``BUCKET_COLUMN``, a bucket index that increases with the value. Equal values share a bucket."""
    if not bounds:
        return df.withColumn(BUCKET_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=value, outputCol=BUCKET_COLUMN
    )
    return bucketizer.transform(df).withColumn(
        BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("int")
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weights: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Compute running sums of ``weights`` ordered by ``value``, with one row per group and distinct value.

    Args:
        rows: Input DataFrame. Group columns must not be null, and the value must not be null or NaN.
        group_cols: Columns that identify an independent series.
        value: The double column to order by.
        weights: Output names mapped to SQL aggregates, evaluated per group and value. Results must not be null.
        descending: Whether to order from highest to lowest value.

    Returns:
        The group columns, the value and, for each weight ``w``: ``w`` itself, ``w_so_far`` (the running sum,
        including the current row) and ``w_total`` (the group total). The ``following`` struct holds the next
        row's value and weights, and is null for the last row of a group.
    """
    aggregated_df = materialize(
        rows.groupBy(*group_cols, value).agg(*aliased_columns(weights))
    )
    sort_order = F.desc if descending else F.asc
    row_struct = F.struct(value, *weights)
    bounds = estimate_bucket_bounds(aggregated_df, value)
    if not bounds:
        return _with_running_sums(
            aggregated_df,
            Window.partitionBy(*group_cols).orderBy(sort_order(value)),
            weights,
            row_struct,
        )

    bucket_keys = [*group_cols, BUCKET_COLUMN]
    bucketed_df = with_range_bucket(aggregated_df, value, bounds)
    first_row = (F.max if descending else F.min)(row_struct).alias("first_step")
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        first_row, *aliased_columns({w: f"sum({w})" for w in weights})
    )
    offset_window = Window.partitionBy(*group_cols).orderBy(sort_order(BUCKET_COLUMN))
    offsets_df = _with_running_sums(
        bucket_totals_df, offset_window, weights, F.col("first_step")
    ).select(
        *bucket_keys,
        F.col("following").alias("next_slice"),
        *aliased_columns({f"{w}_before": f"{w}_so_far - {w}" for w in weights}),
        *[f"{w}_total" for w in weights],
    )
    partial_sums_df = _with_running_sums(
        bucketed_df,
        Window.partitionBy(*bucket_keys).orderBy(sort_order(value)),
        weights,
        row_struct,
    )
    # The sort-merge join reuses the partitioning and sort order of the preceding window operation.
    joined_df = partial_sums_df.drop(*[f"{w}_total" for w in weights]).join(
        offsets_df.hint("merge"), bucket_keys
    )
    return joined_df.select(
        *group_cols,
        value,
        *weights,
        *aliased_columns({f"{w}_so_far": f"{w}_before + {w}_so_far" for w in weights}),
        *[f"{w}_total" for w in weights],
        F.coalesce("following", "next_slice").alias("following"),
    )


def _with_running_sums(
    table: DataFrame,
    window_spec: WindowSpec,
    weights: Collection[str],
    row_struct: Column,
) -> DataFrame:
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return table.withColumns(
        {
            **{f"{w}_so_far": F.sum(w).over(running_frame) for w in weights},
            **{f"{w}_total": F.sum(w).over(full_frame) for w in weights},
            "following": F.lead(row_struct).over(window_spec),
        }
    )
