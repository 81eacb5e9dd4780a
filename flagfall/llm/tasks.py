"""Helpers for running Arrow code in Spark tasks: package distribution, batch size limits and output schemas."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_DISTRIBUTION_LOCK = threading.Lock()


def map_batches(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition. It must yield batches as sequences of columns in ``schema`` order.

    Spark's default batch holds tens of megabytes of text, copied several times off-heap. This lowers the
    session's batch size limit unless one is already set. The limit does not affect results.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    build_batch = make_batch_builder(spark, schema)

    def process_partition(batches: Batches) -> Batches:
        _release_unused_memory()
        yield from map(build_batch, filter(None, transform(batches)))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def make_batch_builder(
    spark: SparkSession, schema: StructType | str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a batch with ``schema`` from lists, NumPy or Arrow arrays."""
    distribute_package(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def extend_schema(
    df: DataFrame, keep_columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Return the schema of ``keep_columns`` followed by the fields in ``extra_ddl``."""
    return StructType(
        [*df.select(*keep_columns).schema, *StructType.fromDDL(extra_ddl)]
    )


def as_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def as_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose rows into columns. Empty input returns an empty list."""
    return list(zip(*rows))


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches on row boundaries so that each slice holds a few megabytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        # Merge a small remainder into the previous slice.
        slice_ids = (
            np.minimum(offsets, max(0, sizes.sum() - SLICE_BYTES // 4)) // SLICE_BYTES
        )
        for start, end in pairwise(run_bounds(slice_ids)):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text (0 for null)."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    text_indices = word_lists.value_parent_indices().filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty), np.bincount(text_indices, minlength=len(texts))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, so that it only needs to be installed on the driver."""
    with _DISTRIBUTION_LOCK:
        distributed_archives = _list_distributed_archives(spark.sparkContext)
        if _PACKAGE_DIR.is_dir() and not distributed_archives:
            folder = create_scratch_folder(spark, "code")
            name = f"{Path(folder.path).name}.zip"
            folder.add_bytes(name, _zip_package())
            spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
            distributed_archives.append(name)


def _release_unused_memory() -> None:
    """Free unused Arrow memory and share NumPy's allocator, so a reused worker does not retain both peaks."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


@cache
def _list_distributed_archives(context: SparkContext) -> list[str]:
    return []


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
