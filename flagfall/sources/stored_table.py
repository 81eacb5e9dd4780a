"""A Parquet table with atomic, crash-safe writes."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.operators.bit_fields import (
    PACKING_CONF,
    BitLayout,
    pack_columns,
    unpack_columns,
)
from flagfall.session import overridden, run_concurrently, estimate_task_count
from flagfall.sources.storage import COMPRESSION, Folder, Journal, WorkFolder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
JOURNAL_DIR = "_journal"

# The partition path that refers to the whole of an unpartitioned table.
ALL_PARTITIONS = ""

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

ROWS_PER_FILE = 1_000_000
# In a shuffle-free write, a task keeps files open for up to this many partitions before falling back to sorting.
OPEN_FILES = 12

# Helper columns that tell the writer how rows are distributed. They are not stored.
_FILE = "_file_of_partition"
_IN_PLACE = "_is_in_place"

# Clean up shuffle files after each write. Otherwise they fill the disks until garbage collection frees them.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
SHUFFLE_FREE_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES + 1),
    # A high open cost gives each task few input files, and therefore few output partitions.
    "spark.sql.files.openCostInBytes": "32m",
    # Prevent a union of single-partition inputs from collapsing into one task.
    "spark.sql.unionOutputPartitioning": "false",
}


def mark_shuffle_free(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Mark rows to be written without a shuffle. Use this when each task's rows span only a few table partitions."""
    return df.withColumn(_IN_PLACE, lit(condition))


class PendingWrite(NamedTuple):
    """A staged write, with functions to read its rows and to commit them to the table."""

    rows: Callable[[], DataFrame]
    commit: Callable[..., None]


class WriteDistribution(NamedTuple):
    """The number of write tasks, and an expression for the number of files in each row's partition."""

    tasks: int
    files: Column


class StoredTable:
    """A plain Parquet table written by Spark's built-in writers, with a journal of its schema and job metadata (*notes*).

    Rows are written once, to a staging directory. A journal entry then records that directory and the partitions
    it replaces, Spark truncates those partitions, and the staged files are moved in. The journal entry is the commit
    point: readers see the new state from then on, and the next writer completes an interrupted swap. A *partition*
    is identified by its relative path, such as ``pickup_month=2024-01``.

    Completing a swap moves files, so call :meth:`settle` before reading rows that will be written back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column] | None = None,
        cluster_by: Sequence[str] = (),
        on_change: Callable[[], None] = lambda: None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.levels = {
            name: expr.cast("string") for name, expr in (partition_by or {}).items()
        }
        self.places = (*self.levels, _FILE)
        self._cluster_by = cluster_by
        self._on_change = on_change
        self._options = options or {}
        # An unpartitioned table's folder is replaced as a whole, so its journal and staged files are kept outside it.
        parent, _, name = self.folder.path.rpartition("/")
        self._desk = (
            self.folder if self.levels else Folder(spark, f"{parent}/_tables/{name}")
        )
        self._journal = Journal(spark, self._desk / JOURNAL_DIR)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return "schema" in self.notes()

    def schema(self) -> StructType:
        """Return the table schema, excluding partition columns."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        stored_schema = StructType.fromJson(self.notes()["schema"])
        return StructType(
            [field for field in stored_schema if field.name not in self.levels]
        )

    def notes(self) -> dict[str, Any]:
        """Return the table's current metadata."""
        return self._journal.latest()

    def note(self, **metadata: Any) -> None:
        """Update the table's metadata without writing rows."""
        self.settle()
        self._journal.record(**metadata)

    def read(self) -> DataFrame:
        """Read the table, excluding partition columns."""
        return self.scan().drop(*self.levels)

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, including partition columns. If ``partitions`` is given, only those are listed and read."""
        df = self._scan(self.folder, self.schema(), partitions)
        if swap := self.notes().get("swap"):
            staged_df = self._scan(self._draft_of(swap), self.schema(), partitions)
            return df.filter(~self._lies_in(swap["replaced"])).unionByName(staged_df)
        return df

    def partitions_in(self, parent: str = ALL_PARTITIONS) -> list[str]:
        """Return the sorted non-empty partitions directly under ``parent``, including those of a pending swap."""
        swap = self.notes().get("swap")
        folders = [self.folder, self._draft_of(swap)] if swap else [self.folder]
        return sorted(
            {
                name
                for folder in folders
                for name in folder.data_in(parent)
                if _has_data_files(folder, name)
            }
        )

    def count_by_partition(
        self, df: DataFrame, weight: Column | int = 1
    ) -> dict[str, int]:
        """Count the rows of ``df`` per target leaf partition.

        ``weight`` is the number of rows that each input row represents.
        """
        return dict(
            self._placed(df).groupBy(self.partition()).agg(F.sum(lit(weight))).collect()
        )

    def belonging_in(
        self, df: DataFrame, partitions: Collection[str], flag_column: str
    ) -> DataFrame:
        """Add a boolean ``flag_column`` marking the rows that belong to the given leaf partitions."""
        return (
            self._placed(df)
            .withColumn(flag_column, self.partition().isin(list(partitions)))
            .drop(*self.levels)
        )

    def partition(self, depth: int | None = None) -> Column:
        """Return an expression for a scanned row's partition path, optionally truncated to ``depth`` levels."""
        names = list(self.levels)[:depth]
        return concat_ws(
            "/",
            *[
                concat(lit(f"{name}="), coalesce(name, lit(NULL_PARTITION)))
                for name in names
            ],
        )

    def spread_for(self, counts: Mapping[str, int]) -> WriteDistribution:
        """Plan a write distribution from the result of :meth:`count_by_partition`. Only large partitions are split."""
        num_files = lit(1)
        if splits := {
            name: math.ceil(count / ROWS_PER_FILE)
            for name, count in counts.items()
            if count > ROWS_PER_FILE
        }:
            num_files = coalesce(
                map_from_arrays(lit(list(splits)), lit(list(splits.values())))[
                    self.partition()
                ],
                num_files,
            )
        return WriteDistribution(
            estimate_task_count(self.spark, sum(counts.values())), num_files
        )

    def dealt(
        self,
        df: DataFrame,
        key: Iterable[Column],
        layout: BitLayout,
        distribution: WriteDistribution | None = None,
    ) -> DataFrame:
        """Repartition rows for writing, packed by ``layout`` during the shuffle, and add the :attr:`places` columns.

        Without a ``distribution``, the rows are counted first. Partitions are split into files by a hash of ``key``.
        Grouping by :attr:`places` and the key then needs no further shuffle, nor does writing rows that retain
        those columns.
        """
        num_tasks, num_files = distribution or self.spread_for(
            self.count_by_partition(df)
        )
        bucketed_df = self._placed(df).withColumn(
            _FILE, pmod(xxhash64(*key), num_files)
        )
        return unpack_columns(
            pack_columns(bucketed_df, layout).repartition(num_tasks, *self.places),
            layout,
        )

    def kept_by_tasks(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` and add the :attr:`places` columns without a shuffle. Use only for inputs of bounded size.

        Each task sorts its own rows and writes one file per table partition it touches.
        """
        coalesced_df = df.coalesce(self.spark.sparkContext.defaultParallelism)
        return self._placed(coalesced_df).withColumn(_FILE, lit(0))

    def overwrite(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the whole table and its metadata. Raise ``FileExistsError`` if the folder holds unrelated files."""
        data_prefix = f"{next(iter(self.levels))}=" if self.levels else "part-"
        self.settle()
        entries = [
            name for name in self.folder.find("*") if not name.startswith(("_", "."))
        ]
        if unexpected_entries := [
            name for name in entries if not name.startswith(data_prefix)
        ]:
            raise FileExistsError(
                f"{self.folder.path} is not such a table: it holds {unexpected_entries}"
            )
        partitions = entries if self.levels or not entries else [ALL_PARTITIONS]
        with self.draft(df) as pending_write:
            pending_write.commit(
                partitions,
                **{
                    **dict.fromkeys(self.notes().keys() - {"schema", "swap"}),
                    **metadata,
                },
            )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows atomically without rewriting existing data."""
        self.replace(df, [], **metadata)

    def replace(
        self, df: DataFrame, partitions: Collection[str], **metadata: Any
    ) -> None:
        """Atomically truncate ``partitions``, append ``df`` and record metadata. ``df`` may read those partitions."""
        with self.draft(df) as pending_write:
            pending_write.commit(partitions, **metadata)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[PendingWrite]:
        """Write rows to a staging directory, which is discarded unless committed within the context.

        Rows are first shuffled by partition to avoid small files.
        Rows prepared by :meth:`dealt`, :meth:`kept_by_tasks` or :func:`mark_shuffle_free` skip that shuffle.
        """
        self.settle()
        temp_dir = WorkFolder(self.spark, self._desk.path, "_draft")
        schema = df.drop(*self.places, _IN_PLACE).schema
        staging_dir = Folder(self.spark, temp_dir / "rows")
        relative_path = staging_dir.path.removeprefix(self._desk / "")

        def commit(partitions: Collection[str] = (), **metadata: Any) -> None:
            self.folder.create()
            swap = {
                "draft": relative_path,
                "replaced": self._fewest_folders(partitions),
            }
            metadata.update(
                self._notes_on_change(chain(partitions, staging_dir.data_in()))
            )
            self._journal.record(**metadata, schema=schema.jsonValue(), swap=swap)
            self.settle()

        try:
            if _IN_PLACE in df.columns:
                is_shuffle_free = col(_IN_PLACE).eqNullSafe(True)
                with overridden(df.sparkSession, SHUFFLE_FREE_WRITE_CONF):
                    self._write(self._placed(df.filter(is_shuffle_free)), staging_dir)
                df = df.filter(~is_shuffle_free)
            self._write(self._gathered(df), staging_dir)
            yield PendingWrite(partial(self._scan, staging_dir, schema), commit)
        finally:
            if (self.notes().get("swap") or {}).get("draft") != relative_path:
                temp_dir.discard()

    def settle(self) -> None:
        """Complete the pending swap recorded in the journal, if any. Every step is idempotent."""
        if not (swap := self.notes().get("swap")):
            return
        staging_dir = self._draft_of(swap)
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"{staging_dir.path} holds the table's new rows and is missing"
            )
        if swap["replaced"]:
            run_concurrently(
                self.spark,
                [partial(self._empty, partition) for partition in swap["replaced"]],
            )
            self._journal.record(swap={**swap, "replaced": []})
        self.folder.take_in(staging_dir)
        self._on_change()
        self._journal.record(swap=None)

    def _notes_on_change(self, partitions: Iterable[str]) -> dict[str, Any]:
        """Return extra metadata to record when ``partitions`` change. Subclasses may override this hook."""
        return {}

    def _draft_of(self, swap: Mapping[str, Any]) -> Folder:
        return Folder(self.spark, self._desk / swap["draft"])

    def _fewest_folders(self, partitions: Collection[str]) -> list[str]:
        """Return the given partitions that exist, collapsing children into their parent if they hold all its data."""
        folders = []
        for parent, children in groupby(
            sorted(partitions), key=lambda name: name.rpartition("/")[0]
        ):
            children = list(children)
            siblings = (
                name for name in self.folder.data_in(parent) if name not in children
            )
            covers_parent = parent and not any(
                _has_data_files(self.folder, name) for name in siblings
            )
            folders += [parent] if covers_parent else children
        return [name for name in folders if self.folder.has(name)]

    def _empty(self, partition: str) -> None:
        # An empty partitioned write produces no data file, whereas an unpartitioned one would.
        empty_writer = (
            self.spark.range(0).withColumn("part", col("id")).write.partitionBy("part")
        )
        empty_writer.option("partitionOverwriteMode", "static").option(
            _SUCCESS_MARKER_KEY, False
        )
        empty_writer.parquet(self.folder / partition, mode="overwrite")

    def _scan(
        self,
        base_dir: Folder,
        schema: StructType,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        partition_fields = [StructField(name, StringType()) for name in self.levels]
        reader = self.spark.read.schema(StructType([*schema, *partition_fields]))
        requested_partitions = sorted(
            {ALL_PARTITIONS} if partitions is None else set(partitions)
        )
        existing_paths = [
            base_dir / name for name in requested_partitions if base_dir.has(name)
        ]
        return (
            reader.option("basePath", base_dir.path) if existing_paths else reader
        ).parquet(*existing_paths)

    def _lies_in(self, partitions: Collection[str]) -> Column:
        path_prefixes = [self.partition(depth) for depth in range(len(self.levels) + 1)]
        return greatest(
            lit(False), *(prefix.isin(list(partitions)) for prefix in path_prefixes)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.levels) if self.levels else df

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not self.levels:
            return df
        if _FILE not in df.columns:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            df = self._placed(df).hint("rebalance", *self.levels)
        return df.sortWithinPartitions(*self.levels, *self._cluster_by)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        writer = (
            df.drop(_FILE, _IN_PLACE)
            .write.options(**self._options)
            .partitionBy(*self.levels)
        )
        with overridden(df.sparkSession, _WRITE_CONF | PACKING_CONF):
            writer.parquet(folder.path, mode="append", compression=COMPRESSION)


def _has_data_files(table: Folder, name: str) -> bool:
    """Return whether ``name`` is a data file or a partition that contains one."""
    return "=" not in name.rpartition("/")[2] or any(
        _has_data_files(table, child) for child in table.data_in(name)
    )
