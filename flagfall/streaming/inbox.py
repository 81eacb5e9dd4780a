"""Streaming sources for trip files that arrive in an inbox directory."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.sources.feeds import FEEDS, LANDED_FILE, Feed
from flagfall.sources.landing import with_source_file

RawStreams = Mapping[Feed, DataFrame]

# Each micro-batch's paths are collected to the driver, so their number must be bounded.
PATHS_PER_BATCH = 1000

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def list_inbox(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file under a directory, oldest first, without opening the files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch or PATHS_PER_BATCH)
        .load(path)
        .select("path")
    )


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a directory, oldest first, with an explicit schema.

    An existing ``_source_file`` is preserved; otherwise it defaults to the input file name.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_source_file(reader.parquet(path))


def read_feeds(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> RawStreams:
    """Return a stream for each feed, read from the subdirectory named after it."""
    return {
        feed: read_inbox(
            spark,
            f"{inbox_dir}/{feed.name}",
            feed.schema.add(LANDED_FILE, "string"),
            files_per_batch,
        )
        for feed in FEEDS
    }


def process_available(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until they have processed all available data."""
    with _run_queries(
        writer.trigger(availableNow=True) for writer in writers
    ) as queries:
        for query in queries:
            query.awaitTermination()


def follow(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until one of them fails or is stopped."""
    spark.streams.resetTerminated()
    with _run_queries(writers):
        spark.streams.awaitAnyTermination()


@contextmanager
def _run_queries(writers: Iterable[DataStreamWriter]) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.start())
        yield queries
    finally:
        for query in queries:
            query.stop()
