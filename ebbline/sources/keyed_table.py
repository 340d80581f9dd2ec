"""Merge-on-read tables with upserts and deletes whose cost scales with batch size rather than table size.

Each write creates a plain Parquet dataset in a new folder, named after the version range it covers. The folder
starting at 0 is the base snapshot; later ones hold only changed keys, and reads take each key's latest version.
A folder is visible only once Spark has committed it and is then immutable, so an interrupted write loses no data
and readers always see complete batches.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.lines import month_number
from ebbline.plans.materialize import materialize
from ebbline.plans.sizing import broadcast_if_small, size_in_bytes
from ebbline.schemas import to_ddl
from ebbline.sources.storage import list_complete_datasets, join_path
from ebbline.sources.tables import empty_table, partitioned_writer

# Compact this many change folders into one when each covers the same number of writes, to limit read amplification.
FOLDED_TOGETHER = 8

_CHANGE_TYPES = {"write_no": "int", "is_row": "boolean"}


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the SQL expression that derives it from a row's key."""

    column: str
    expression: str


@dataclass(frozen=True)
class ChangedKeys:
    """The distinct keys affected by a batch, with a broadcast hint if small, and their partitions."""

    keys: DataFrame
    partitions: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with a few rows per key. All writes are idempotent."""

    spark: SparkSession
    location: str
    types: Mapping[str, str]
    keys: Sequence[str]
    partitioning: Partitioning = Partitioning("part_no", "0")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. The result is empty if the table was never written."""
        return self._read(partitions, None)

    def lookup(self, changed_keys: ChangedKeys) -> DataFrame:
        """Return the rows matching the changed keys, scanning only their partitions."""
        return self._read(changed_keys.partitions, changed_keys.keys)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((last for _, last in self._finished()), default=0)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(
            partitioned_writer(self._typed(rows), self.partitioning.column),
            0,
            self.version() + 1,
        )

    def changed_keys(self, rows: DataFrame) -> ChangedKeys:
        """Return the distinct keys in ``rows`` and their partitions."""
        keys = materialize(rows.select(*self.keys).distinct())
        partition = F.expr(self.partitioning.expression).alias("partition_no")
        partition_sizes = dict(
            keys.groupBy(partition).agg(size_in_bytes(keys)).collect()
        )
        return ChangedKeys(
            broadcast_if_small(keys, sum(partition_sizes.values())),
            sorted(partition_sizes),
        )

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Insert ``rows``, replacing all existing rows for their keys. Delete keys that appear only in ``cleared``."""
        changes = rows.select(*self.types, F.lit(True).alias("is_row"))
        if cleared is not None:
            changes = changes.unionByName(
                cleared.select(*self.keys), allowMissingColumns=True
            )
        next_version = self.version() + 1
        self._write_changes(
            self._typed(changes, "is_row", f"{next_version} AS write_no"),
            next_version,
            next_version,
        )
        self._fold_changes()

    def compact(self) -> list[str]:
        """Merge all changes into a new base snapshot and return the obsolete folders, which can be deleted."""
        if any(first for first, _ in self._live()):
            self.overwrite(self.read())
        return [
            self._folder(*span)
            for span in sorted(set(self._finished()) - set(self._live()))
        ]

    def _read(
        self, partitions: Collection[int] | None, lookup_keys: DataFrame | None
    ) -> DataFrame:
        def apply_filters(rows: DataFrame) -> DataFrame:
            if partitions is not None:
                rows = rows.filter(
                    f"{self.partitioning.column} IN ({', '.join(map(str, partitions)) or 'NULL'})"
                )
            return (
                rows
                if lookup_keys is None
                else rows.join(lookup_keys, lookup_keys.columns, "left_semi")
            )

        active_spans = self._live()
        base_df = apply_filters(
            self._scan([span for span in active_spans if not span[0]], {})
        ).select(*self.types)
        if not (change_spans := [span for span in active_spans if span[0]]):
            return base_df
        changes = apply_filters(self._scan(change_spans, _CHANGE_TYPES))
        unchanged_df = base_df.join(changes, list(self.keys), "left_anti").select(
            *self.types
        )
        return unchanged_df.union(
            self._newest(changes).filter("is_row").select(*self.types)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("write_no"))
        )
        return (
            changes.withColumn("write_age", version_rank)
            .filter("write_age = 1")
            .drop("write_age")
        )

    def _fold_changes(self) -> None:
        while (
            len(
                latest_spans := [span for span in self._live() if span[0]][
                    :FOLDED_TOGETHER
                ]
            )
            == FOLDED_TOGETHER
        ):
            if len({last - first for first, last in latest_spans}) > 1:
                return
            self._write_changes(
                self._newest(self._scan(latest_spans, _CHANGE_TYPES)),
                latest_spans[-1][0],
                latest_spans[0][1],
            )

    def _finished(self) -> list[tuple[int, int]]:
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in list_complete_datasets(self.spark, self.location)
        )
        return [(int(match[1]), int(match[2])) for match in matches if match]

    def _live(self) -> list[tuple[int, int]]:
        """Return the smallest set of committed version ranges that covers all writes, newest first."""
        active_spans = []
        for first, last in sorted(
            self._finished(), key=lambda span: (-span[1], span[0])
        ):
            if not active_spans or last < active_spans[-1][0]:
                active_spans.append((first, last))
        return active_spans

    def _folder(self, first: int, last: int) -> str:
        return join_path(self.location, f"{first:06}-{last:06}")

    def _scan(
        self, spans: Sequence[tuple[int, int]], extra_types: Mapping[str, str]
    ) -> DataFrame:
        schema = to_ddl({**self.types, **extra_types, self.partitioning.column: "int"})
        if not spans:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder(*span) for span in spans)
        )

    def _typed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        typed_df = rows.selectExpr(
            *[f"CAST({name} AS {sql_type})" for name, sql_type in self.types.items()],
            *extra_exprs,
        )
        return typed_df.withColumn(
            self.partitioning.column, F.expr(self.partitioning.expression).cast("int")
        )

    def _write_changes(self, changes: DataFrame, first: int, last: int) -> None:
        # Sort instead of using partitionBy: a small batch stays in one file, and row groups can still be skipped.
        self._write(
            changes.hint("rebalance")
            .sortWithinPartitions(self.partitioning.column)
            .write,
            first,
            last,
        )

    def _write(self, writer: DataFrameWriter, first: int, last: int) -> None:
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            self._folder(first, last)
        )


def partition_by_month(date_column: str) -> Partitioning:
    """Return a partitioning by calendar month, with yyyyMM partition values."""
    return Partitioning("month_no", month_number(date_column))
