"""Size-based broadcast and partitioning decisions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.sql import quote
from ebbline.plans.materialize import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_VALUE = 8
MAX_GROUPS_PER_TASK = 500_000


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of a DataFrame in bytes.

    Supports numeric, date, string, binary and numeric array columns.
    """
    size_exprs = [f"{BYTES_PER_VALUE * (len(table.columns) + 1)}L"]
    for name, sql_type in table.dtypes:
        if sql_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quote(name)}), 0)")
        elif sql_type.startswith("array"):
            size_exprs.append(f"greatest(size({quote(name)}), 0) * {BYTES_PER_VALUE}")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small DataFrame. Larger ones use a shuffle join, where Spark handles skewed keys.

    Pass ``size`` in bytes if it is already known. Otherwise the DataFrame is materialized and measured.
    """
    if size is None:
        table = materialize(table)
        size = table.agg(size_in_bytes(table)).first()[0]
    return F.broadcast(table) if size <= MAX_BROADCAST_BYTES else table


def estimate_aggregation_tasks(spark: SparkSession, groups: int) -> int:
    """Return the number of tasks needed to use every core and aggregate up to ``groups`` groups in memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(groups / MAX_GROUPS_PER_TASK)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
