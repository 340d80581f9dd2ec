"""Read and write Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.schemas import EXPORT_HEADERS, to_ddl
from ebbline.sources.storage import exists, is_complete, join_path, replace_folder


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(
    spark: SparkSession, location: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if the table does not exist."""
    if not exists(spark, location):
        return empty_table(spark, to_ddl(column_types))
    return (
        spark.read.schema(to_ddl(column_types)).parquet(location).select(*column_types)
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw invoice lines from Parquet, accepting either canonical column names or CSV header names."""
    return normalize_column_names(spark.read.parquet(str(location)))


def normalize_column_names(lines: DataFrame) -> DataFrame:
    """Rename export columns to their canonical names, such as ``CustomerID`` to ``customer_id``."""
    return lines.withColumnsRenamed(
        {header: name for name, header in EXPORT_HEADERS.items()}
    )


def write_table(table: DataFrame, location: str) -> str:
    """Write or replace a Parquet dataset, verify that the write completed and return its location.

    The previous dataset stays readable until the new one is complete; see ``replace_folder``.
    """
    spark = table.sparkSession
    replace_folder(spark, location, table.write.parquet)
    if not is_complete(spark, location):
        raise OSError(f"The dataset was not written to {location}")
    return location


def overwrite_partitions(table: DataFrame, location: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``table``, using dynamic partition overwrite."""
    writer = partitioned_writer(table, *partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(location)


def partitioned_writer(table: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that produces one file per small partition and splits large partitions across tasks."""
    return table.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)
