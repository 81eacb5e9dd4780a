"""Streaming ingestion into the raw tables and upserts into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from flagfall.datasets import Warehouse
from flagfall.plans.staging import stage
from flagfall.sources.feeds import SOURCE_FILE, Feed
from flagfall.sources.landing import read_deliveries
from flagfall.sources.monthly_table import MonthlyTable
from flagfall.streaming.inbox import RawStreams
from flagfall.streaming.sinks import is_replay
from flagfall.warehouse.merge import merge_trips

LOADS_PER_COMPACTION = 50


def build_raw_ingest_writer(
    files: DataFrame, warehouse: Warehouse, feed: Feed, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends a feed's incoming files to its raw table and periodically compacts small loads.

    Each micro-batch is one load. Files are read with their own schemas, so schema evolution works as in any load.
    A source file's rows may span batches, so a known file name does not mean that the file is fully loaded. Only
    files that were already in the table when the stream first started are skipped.
    """
    raw_table = warehouse.raw_tables[feed]
    progress_key = f"stream:{checkpoint_dir}"
    if progress_key not in raw_table.table.notes():
        raw_table.table.note(
            **{
                progress_key: {
                    "skipped_files": list(raw_table.files()),
                    "last_batch": None,
                }
            }
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_table.table.settle()
        progress = raw_table.table.notes()[progress_key]
        paths = sorted(row["path"] for row in batch_df.collect())
        if paths and not is_replay(batch_id, progress["last_batch"]):
            is_skipped = col(SOURCE_FILE).isin(progress["skipped_files"])
            new_dfs = [
                df.filter(~is_skipped) for df in read_deliveries(warehouse.spark, paths)
            ]
            raw_table.append(
                new_dfs, **{progress_key: {**progress, "last_batch": batch_id}}
            )
            if raw_table.last_load() % LOADS_PER_COMPACTION == 0:
                raw_table.compact(warehouse.merged_loads().get(feed.name, 0))

    return files.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def build_fact_upsert_writer(
    raw_streams: RawStreams, zones: DataFrame, table: MonthlyTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that stages, enriches and upserts trips into the fact table, however late they arrive.

    The table itself is the only state, and the merge is idempotent.
    """
    writer = stage(raw_streams).writeStream
    return writer.foreachBatch(
        lambda batch_df, _: merge_trips(table, batch_df, zones)
    ).option("checkpointLocation", checkpoint_dir)
