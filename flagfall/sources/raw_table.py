"""The stored raw table of a feed: every row of every loaded file, unchanged."""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, size, when
from pyspark.sql.types import StructType

from flagfall.functions.clock import month_label
from flagfall.operators.evolution import align_to_schema, widen_schema
from flagfall.sources.feeds import SOURCE_FILE, Feed
from flagfall.sources.monthly_table import (
    MONTH_COLUMN,
    SMALL_FILE_BYTES,
    Month,
    MonthlyTable,
    month_partitions,
)
from flagfall.sources.stored_table import mark_shuffle_free

log = logging.getLogger(__name__)

LOAD_ID_COLUMN = "load_id"


class RawTable:
    """Raw trips, partitioned by pickup month and clustered by source file.

    Each write is an atomic *load* with a sequential ID and its own subpartition in every month it touches.
    Downstream jobs use the load IDs to read incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        on_change: Callable[[], None] = lambda: None,
    ):
        self.feed = feed
        month = month_label(col(feed.pickup_column))
        self.table = MonthlyTable(
            spark,
            path,
            month,
            {LOAD_ID_COLUMN: col(LOAD_ID_COLUMN)},
            [SOURCE_FILE],
            on_change,
        )

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or 0 if there is none."""
        return self.table.notes().get("last_load", 0)

    def files(self) -> dict[str, int]:
        """Return the row count of each source file in the table."""
        return self.table.notes().get("files", {})

    def schema(self) -> StructType:
        """Return the merged schema of all loaded files, with columns in order of first appearance."""
        return self.table.schema() if self.table.exists() else StructType()

    def read(
        self, months: Collection[Month] | None = None, after_load: int = 0
    ) -> DataFrame:
        """Read committed loads, pruning partitions by both arguments. The result is empty before the first load."""
        if not self.table.exists():
            return align_to_schema(self.table.spark.range(0), self.feed.schema)
        return (
            self.table.scan(month_partitions(months))
            .filter(_load_id() > after_load)
            .drop(MONTH_COLUMN, LOAD_ID_COLUMN)
        )

    def months_of(self, df: DataFrame) -> list[Month]:
        """Return the distinct pickup months in ``df`` after aligning it to the feed's schema."""
        return list(self.table.count_by_month(align_to_schema(df, self.feed.schema)))

    def append(self, dfs: Sequence[DataFrame], **metadata: Any) -> dict[str, int]:
        """Append the DataFrames as one load and return the number of rows written per source file.

        Each DataFrame must have ``_source_file``. Schemas may otherwise differ, and new columns are added to the table.
        An empty load leaves an existing table unchanged.
        """
        load_id, load_df = self._next_load(dfs)
        with self.table.draft(load_df) as pending_write:
            added_counts = _count_rows_per_file(pending_write.rows())
            file_counts = self.files()
            if added_counts or not self.table.exists():
                file_counts.update(
                    {
                        name: file_counts.get(name, 0) + count
                        for name, count in added_counts.items()
                    }
                )
                pending_write.commit(last_load=load_id, files=file_counts, **metadata)
                log.info(
                    "%s: load %d added %s", self.feed.raw_table, load_id, added_counts
                )
        return added_counts

    def editions_among(self, landed_df: DataFrame) -> DataFrame:
        """Return the rows of redelivered files, whose names match files that are already loaded."""
        return landed_df.filter(col(SOURCE_FILE).isin(list(self.files())))

    def replace_files(self, redelivered_df: DataFrame) -> None:
        """Atomically replace all rows of the source files in ``redelivered_df``, across all months."""
        self.table.settle()
        load_id, load_df = self._next_load([redelivered_df])
        file_counts = _count_rows_per_file(load_df)
        is_redelivered = col(SOURCE_FILE).isin(list(file_counts))
        affected_partitions = self.table.count_by_partition(
            self.table.scan().filter(is_redelivered)
        )
        retained_df = mark_shuffle_free(
            self.table.scan(affected_partitions)
            .filter(~is_redelivered)
            .drop(MONTH_COLUMN)
        )
        load_df = load_df.unionByName(retained_df, allowMissingColumns=True)
        self.table.replace(
            load_df,
            affected_partitions,
            last_load=load_id,
            files={**self.files(), **file_counts},
        )
        log.info("%s: load %d replaced %s", self.feed.raw_table, load_id, file_counts)

    def compact(
        self,
        merged_load_id: int,
        months: Collection[Month] | None = None,
        small_bytes: int = SMALL_FILE_BYTES,
    ) -> None:
        """Compact each month's small loads: those up to ``merged_load_id`` into that load, the rest into the latest.

        A row's load ID never decreases, so incremental readers miss no rows. A reader whose high-water mark
        is exactly ``merged_load_id`` also reprocesses none.
        """
        target_load_id = when(_load_id() <= merged_load_id, merged_load_id).otherwise(
            self.last_load()
        )
        sizes_df = (
            self.table.data_files(months)
            .groupBy(MONTH_COLUMN, LOAD_ID_COLUMN)
            .agg(F.sum("file_size").alias("size"))
        )
        groups = sizes_df.filter(col("size") < small_bytes).groupBy(
            MONTH_COLUMN, target_load_id
        )
        groups = groups.agg(collect_list(self.table.partition()).alias("loads")).filter(
            size("loads") > 1
        )
        if partitions := [name for row in groups.collect() for name in row["loads"]]:
            self.table.replace(
                self.table.scan(partitions).withColumn(LOAD_ID_COLUMN, target_load_id),
                partitions,
            )

    def _next_load(self, dfs: Sequence[DataFrame]) -> tuple[int, DataFrame]:
        pickup_schema = StructType([self.feed.schema[self.feed.pickup_column]])
        stored_schema = self.schema()
        schema = widen_schema(
            stored_schema,
            [*(df.schema for df in dfs), pickup_schema],
            declared=self.feed.schema,
        )
        if conflicting_columns := {MONTH_COLUMN, LOAD_ID_COLUMN} & set(schema.names):
            raise ValueError(
                f"column names {sorted(conflicting_columns)} are reserved for the table's folders"
            )
        if stored_schema.names and (new_columns := schema.names[len(stored_schema) :]):
            log.info("%s: new columns %s", self.feed.raw_table, new_columns)
        load_id = self.last_load() + 1
        load_df = reduce(DataFrame.union, [align_to_schema(df, schema) for df in dfs])
        # Rows in their source file's month are already colocated. Only late and misdated rows need a shuffle.
        is_in_file_month = col(SOURCE_FILE).contains(
            month_label(col(self.feed.pickup_column))
        )
        return load_id, mark_shuffle_free(
            load_df.withColumn(LOAD_ID_COLUMN, lit(str(load_id))), is_in_file_month
        )


def _load_id() -> Column:
    return col(LOAD_ID_COLUMN).cast("int")


def _count_rows_per_file(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(SOURCE_FILE).count().collect())
