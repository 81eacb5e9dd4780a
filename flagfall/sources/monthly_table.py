"""A stored table partitioned by pickup month, with optional subpartitions."""

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from flagfall.sources.stored_table import (
    NULL_PARTITION,
    OPEN_FILES,
    StoredTable,
    mark_shuffle_free,
)

# ``YYYY-MM``, or None for trips without a pickup time.
Month = str | None

MONTH_COLUMN = "pickup_month"

SMALL_FILE_BYTES = 32 * 2**20
# Target file size for compaction, as a multiple of the small-file threshold.
LARGE_FILE_FACTOR = 4
# Compaction commits after this many scans to bound the query plan size.
SCANS_PER_COMMIT = 128


def in_months(month: Column, months: Collection[Month]) -> Column:
    """Check whether ``month`` is in ``months``, where None matches null. The result is never null."""
    return coalesce(month, lit(NULL_PARTITION)).isin(
        [label or NULL_PARTITION for label in months]
    )


def month_partitions(months: Collection[Month] | None) -> list[str] | None:
    """Return the partition names for ``months``, or None (all partitions) if ``months`` is None."""
    return (
        None
        if months is None
        else [f"{MONTH_COLUMN}={month or NULL_PARTITION}" for month in months]
    )


class MonthlyTable(StoredTable):
    """A table with month as its top-level partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: Column,
        subpartition_by: Mapping[str, Column] | None = None,
        cluster_by: Sequence[str] = (),
        on_change: Callable[[], None] = lambda: None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(
            spark,
            path,
            {MONTH_COLUMN: month, **(subpartition_by or {})},
            cluster_by,
            on_change,
            options,
        )
        self.month = month.alias(MONTH_COLUMN)

    def months(self) -> list[Month]:
        """List the non-empty months, oldest first, including any being emptied by an unfinished swap."""
        labels = [
            name.removeprefix(f"{MONTH_COLUMN}=") for name in self.partitions_in()
        ]
        return [None if label == NULL_PARTITION else label for label in labels]

    def versions(self) -> dict[str, str]:
        """Map each month partition ever written to a version token that changes on every write to it."""
        return self.notes().get("versions", {})

    def count_by_month(self, df: DataFrame) -> dict[Month, int]:
        """Count the rows of ``df`` per month."""
        return dict(df.groupBy(self.month).count().collect())

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the table. If ``months`` is given, only those partition directories are listed and read."""
        return self.scan(month_partitions(months)).drop(*self.levels)

    def replace_months(
        self, df: DataFrame, months: Collection[Month], **metadata: Any
    ) -> None:
        """Overwrite whole month partitions using :meth:`replace`."""
        self.replace(df, month_partitions(months), **metadata)

    def data_files(self, months: Collection[Month] | None = None) -> DataFrame:
        """Return the partition columns, ``file_path`` and ``file_size`` of each non-empty data file."""
        self.settle()
        df = self.scan(month_partitions(months))
        return df.select(
            *self.levels, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def compact(
        self,
        months: Collection[Month] | None = None,
        small_bytes: int = SMALL_FILE_BYTES,
    ) -> list[str]:
        """Compact partitions until each has at most one small file, and return the ones rewritten.

        No shuffle is needed: the task that writes a file reads the files it replaces.
        """
        compacted_file_counts: dict[str, int] = {}
        target_bytes = LARGE_FILE_FACTOR * small_bytes
        while True:
            partition_stats = self.data_files(months).groupBy(self.partition())
            partition_stats = partition_stats.agg(
                F.sum("file_size"),
                count_if(col("file_size") < small_bytes).alias("small"),
            )
            fragmented_sizes = {
                name: size
                for name, size, _ in partition_stats.filter("small > 1").collect()
            }
            # Merged data compresses better, so a partition that is still fragmented gets fewer files on each pass.
            target_file_counts = {
                name: max(
                    1,
                    min(
                        size // target_bytes, compacted_file_counts.get(name, size) // 2
                    ),
                )
                for name, size in fragmented_sizes.items()
            }
            if not target_file_counts:
                return sorted(compacted_file_counts)
            pending_groups = _bin_pack_partitions(fragmented_sizes, target_bytes)
            while batch := list(islice(pending_groups, SCANS_PER_COMMIT)):
                scans = [
                    self.scan(group).coalesce(target_file_counts[group[0]])
                    for group in batch
                ]
                self.replace(
                    mark_shuffle_free(reduce(DataFrame.union, scans)),
                    [name for group in batch for name in group],
                )
            compacted_file_counts.update(target_file_counts)

    def _notes_on_change(self, partitions: Iterable[str]) -> dict[str, Any]:
        months = (name.partition("/")[0] for name in partitions)
        return {
            "versions": {**self.versions(), **dict.fromkeys(months, uuid.uuid4().hex)}
        }


def _bin_pack_partitions(
    sizes: Mapping[str, int], max_bytes: int
) -> Iterator[list[str]]:
    """Pack partitions into groups that one task can write. A partition over ``max_bytes`` gets its own group."""
    group: list[str] = []
    for name in sorted(sizes):
        if group and (
            len(group) == OPEN_FILES or sum(map(sizes.get, [*group, name])) > max_bytes
        ):
            yield group
            group = []
        group.append(name)
    yield group
