"""Pearson correlations for all column pairs, using pairwise-complete observations.

Each task computes centered sums per pair with matrix products, and Spark merges the partial aggregates. This takes
a single pass, does not explode rows by column pair, and avoids catastrophic cancellation between large squares.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ebbline.functions.numeric import ratio
from ebbline.functions.sql import with_sql_columns, name_at, aliased_columns, quote

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMN_STATS = ("mean", "squares", "low", "high")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each pair of columns.

    ``column_a`` precedes ``column_b`` in ``columns``. Null and NaN are treated as missing. The correlation is
    null if either column is constant over the rows where both are present.
    """
    stats_schema = ", ".join(
        f"{name}_{side} double" for side in "ab" for name in _COLUMN_STATS
    )
    values = df.selectExpr(
        *(f"double({quote(name)}) AS value_{n}" for n, name in enumerate(columns))
    )
    partial_stats = values.mapInArrow(
        _compute_partition_stats,
        f"a long, b long, rows long, products double, {stats_schema}",
    )
    pairs = df.sparkSession.range(len(columns) - 1, numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {len(columns) - 1})) AS b", "0L AS rows"
    )
    pair_window = "OVER (PARTITION BY a, b)"
    means = {
        f"mean_{side}": f"low_{side} - min(low_{side}) {pair_window} + mean_{side}"
        for side in "ab"
    }
    offsets = {
        f"offset_{side}": f"mean_{side} - try_divide(sum(rows * mean_{side}) {pair_window}, sum(rows) {pair_window})"
        for side in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + rows * pow(offset_{side}, 2)))" for side in "ab"
    )
    coefficient = ratio("sum(products + rows * offset_a * offset_b)", denominator)
    both_nonconstant = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    agg_exprs = {
        "pair_count": "sum(rows)",
        "correlation": f"if({both_nonconstant}, greatest(-1D, least(1D, {coefficient})), NULL)",
    }
    aligned = with_sql_columns(
        partial_stats.unionByName(pairs, allowMissingColumns=True), means
    )
    merged = (
        with_sql_columns(aligned, offsets)
        .groupBy("a", "b")
        .agg(*aliased_columns(agg_exprs))
    )
    return merged.select(
        *(name_at(columns, f"int({side})").alias(f"column_{side}") for side in "ab"),
        *agg_exprs,
    )


class _PairwiseStats(NamedTuple):
    """Square matrices where entry ``[a, b]`` is a statistic of column ``a`` over rows where ``b`` is also present.

    ``mean`` is stored as an offset from ``low`` to preserve precision for values far from zero.
    """

    rows: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_stats = chain.from_iterable(map(_stats_by_null_pattern, batches))
    if (first := next(partial_stats, None)) is not None:
        stats = reduce(_merge_stats, partial_stats, first)
        a, b = np.nonzero(np.triu(stats.rows, 1))
        indices = {"a": (a, b), "b": (b, a)}
        column_stats = {
            f"{name}_{side}": getattr(stats, name)[idx]
            for side, idx in indices.items()
            for name in _COLUMN_STATS
        }
        yield pa.record_batch(
            {"a": a, "b": b, "rows": stats.rows[a, b], "products": stats.products[a, b]}
            | column_stats
        )


def _stats_by_null_pattern(batch: pa.RecordBatch) -> Iterator[_PairwiseStats]:
    """Yield statistics for each group of rows with the same null pattern. There are usually few distinct patterns."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    null_masks = np.packbits(np.isnan(values), axis=1)
    order = np.lexsort(null_masks.T)
    for group in np.split(
        values[order],
        1 + np.flatnonzero(np.diff(null_masks[order], axis=0).any(axis=1)),
    ):
        present = ~np.isnan(group[0])
        pair_mask, low, high = (
            np.outer(present, present),
            group.min(axis=0),
            group.max(axis=0),
        )
        group -= low
        group -= (mean := group.mean(axis=0))
        products = group.T @ group
        column_stats = (mean, products.diagonal(), low, high)
        pair_stats = (
            np.where(pair_mask, stat[:, None], fill)
            for stat, fill in zip(column_stats, (0, 0, np.nan, np.nan))
        )
        yield _PairwiseStats(
            pair_mask * len(group), np.where(pair_mask, products, 0), *pair_stats
        )


def _merge_stats(some: _PairwiseStats, more: _PairwiseStats) -> _PairwiseStats:
    """Merge the partial statistics of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    row_counts = some.rows + more.rows
    low = np.fmin(some.low, more.low)
    left_mean, right_mean = (
        np.nan_to_num(stats.low - low) + stats.mean for stats in (some, more)
    )
    delta = right_mean - left_mean
    weight = more.rows / np.maximum(row_counts, 1)
    return _PairwiseStats(
        row_counts,
        some.products + more.products + some.rows * weight * delta * delta.T,
        left_mean + weight * delta,
        some.squares + more.squares + some.rows * weight * delta * delta,
        low,
        np.fmax(some.high, more.high),
    )
