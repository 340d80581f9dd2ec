"""Exact-size, reproducible random sampling, stratified by calendar month.

Each line gets a random sort key (``ticket``), and the lines with the smallest keys are sampled. Keys come from
a hash of the line and the seed, so row order and partitioning do not matter. Duplicate lines are
indistinguishable, so they are grouped into one sampling unit (``lot``) with one key per copy.

Counting the duplicates of every line would shuffle the whole table. Sampling therefore runs in two stages:
first over hash buckets, which needs only their row counts, then over the lines of the few selected buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.config import SEED
from ebbline.functions.sql import with_sql_columns, aliased_columns, quote
from ebbline.plans.ordered import top_n_per_group
from ebbline.plans.sizing import broadcast_if_small

_BUCKETS_PER_DRAW = 32


def monthly_sample(lines: DataFrame, size: int = 100, seed: int = SEED) -> DataFrame:
    """Sample ``size`` lines from each month of ``invoice_date``, or all lines if the month has fewer.

    Sampling is uniform and without replacement. Returns ``month_start``, ``draw_no`` (from 1) and
    ``month_rows``, followed by the input columns.
    """
    if size <= 0:
        raise ValueError(f"The sample size must be positive, got {size}")
    fields = [quote(name) for name in lines.columns]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    fingerprint = f"xxhash64({seed}L, {', '.join(f'{field}, {field} IS NULL' for field in fields)})"
    sampling_columns = {
        "month_start": "trunc(invoice_date, 'month')",
        "lot": f"struct({', '.join(fields)})",
        "fingerprint": fingerprint,
    }
    hashed = lines.filter("invoice_date IS NOT NULL").select(
        *aliased_columns(sampling_columns)
    )
    bucketed = hashed.withColumn(
        "bucket", F.pmod("fingerprint", F.lit(size * _BUCKETS_PER_DRAW))
    )

    bucket_keys = ["month_start", "bucket"]
    quotas = broadcast_if_small(_allocate_bucket_quotas(bucketed, size, seed))
    sampling_units = (
        bucketed.join(quotas, bucket_keys)
        .groupBy(*bucket_keys, "quota", "month_rows", "fingerprint", "lot")
        .agg(F.count("*").alias("copies"))
    )
    month_window = Window.partitionBy("month_start").orderBy(
        F.xxhash64("ticket"), "lot"
    )
    return _sample_by_quota(sampling_units, bucket_keys, size).select(
        "month_start",
        F.row_number().over(month_window).alias("draw_no"),
        "month_rows",
        "lot.*",
    )


def _allocate_bucket_quotas(bucketed: DataFrame, size: int, seed: int) -> DataFrame:
    """Allocate each month's sample size across its hash buckets, omitting buckets with a zero quota."""
    bucket_counts = bucketed.groupBy("month_start", "bucket").agg(
        F.count("*").alias("copies")
    )
    sampling_columns = {
        "lot": "bucket",
        "fingerprint": f"xxhash64({seed}L, month_start, bucket)",
        "quota": str(size),
        "month_rows": "sum(copies) OVER (PARTITION BY month_start)",
    }
    sampled = _sample_by_quota(
        with_sql_columns(bucket_counts, sampling_columns), ["month_start"], size
    )
    return sampled.groupBy("month_start", "bucket", "month_rows").agg(
        F.count("*").alias("quota")
    )


def _sample_by_quota(
    sampling_units: DataFrame, group_keys: Sequence[str], max_quota: int
) -> DataFrame:
    """Return one row for each of a group's ``quota`` smallest sort keys, where each unit has ``copies`` keys.

    Sort keys are exponentially distributed. The gap before the k-th smallest of n such keys is also
    exponential, with rate n - k + 1 (Renyi, 1953), so only the smallest few are generated for a unit of any size.
    """

    def exponential_gap(k: str) -> Column:
        uniform = f"(shiftrightunsigned(xxhash64(fingerprint, bigint({k})), 11) + 1) / {2**53}"
        return F.expr(f"-ln({uniform}) / (copies - {k} + 1)")

    def limit_to_quota(df: DataFrame) -> DataFrame:
        order = [F.col("ticket"), F.col("lot")]
        return top_n_per_group(df, group_keys, order, max_quota, "place").filter(
            "place <= quota"
        )

    candidates = limit_to_quota(
        sampling_units.withColumn("ticket", exponential_gap("1"))
    )
    exploded = candidates.selectExpr(
        "*", "explode(sequence(1L, least(copies, quota))) AS copy_no"
    )
    unit_window = Window.partitionBy(*group_keys, "place").orderBy("copy_no")
    return limit_to_quota(
        exploded.withColumn(
            "ticket", F.sum(exponential_gap("copy_no")).over(unit_window)
        )
    )
