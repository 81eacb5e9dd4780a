"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flagfall.session import overridden
from flagfall.sources.storage import Folder, WorkFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A task falls back to sorting at this many open files. Partitioning by a boolean column stays below the limit.
_SPLIT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = WorkFolder(spark, tempfile.gettempdir(), "flagfall")
    folder.discard_at_exit()
    context.setCheckpointDir(folder.path)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create a folder under the checkpoint directory that is deleted when the Spark application ends."""
    folder = WorkFolder(spark, get_checkpoint_dir(spark), label)
    folder.discard_at_exit()
    return folder


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new folder under the checkpoint directory and delete it when the context exits."""
    folder = WorkFolder(spark, get_checkpoint_dir(spark), "work")
    try:
        yield folder
    finally:
        folder.discard()


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, so that they are computed once and Spark knows their size."""
    folder = folder or create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder / "rows")
    return folder.spark.read.schema(rows.schema).parquet(folder / "rows")


def materialize_partitioned(
    rows: DataFrame, flag_column: str, folder: Folder
) -> DataFrame:
    """Like :func:`materialize`, but partition by a boolean column so that filters on it prune partitions."""
    with overridden(rows.sparkSession, _SPLIT_WRITE_CONF):
        rows.write.partitionBy(flag_column).parquet(folder / "rows")
    return folder.spark.read.schema(rows.schema).parquet(folder / "rows")


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with work_folder(spark) as temp_dir:
        yield lambda rows: materialize(rows, WorkFolder(spark, temp_dir.path, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative result with a reliable checkpoint.

    Spark's size estimate carries over, so use :func:`materialize` for DataFrames that are self-joined.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()
