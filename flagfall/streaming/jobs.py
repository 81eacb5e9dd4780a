"""Named streaming jobs, with fixed output and checkpoint paths in the warehouse."""

from pyspark.sql.streaming import DataStreamWriter

from flagfall.datasets import Warehouse
from flagfall.sources.feeds import FEEDS
from flagfall.streaming.inbox import list_inbox, read_feeds
from flagfall.streaming.routing import RoutedTrips, build_quality_routing_writer
from flagfall.streaming.sinks import BatchLog
from flagfall.streaming.tables import build_fact_upsert_writer, build_raw_ingest_writer
from flagfall.streaming.timely import (
    HourlyDemandTable,
    build_trip_dedup_writer,
    build_hourly_demand_writer,
    refund_alerts,
)

JOB_NAMES = (
    "raw_tables",
    "fact_table",
    "distinct_trips",
    "refund_alerts",
    "demand_board",
    "routed_trips",
)


def build_streaming_job(
    name: str, inbox_dir: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> list[DataStreamWriter]:
    """Build a job's unstarted stream writers. A job with its own output writes to a directory named after it."""
    spark = warehouse.spark
    output_dir = warehouse.folder / name
    checkpoint_dir = warehouse.folder / f"_checkpoints/{name}"
    if name == "raw_tables":
        file_streams = {
            feed: list_inbox(spark, f"{inbox_dir}/{feed.name}", files_per_batch)
            for feed in FEEDS
        }
        return [
            build_raw_ingest_writer(
                file_streams[feed], warehouse, feed, f"{checkpoint_dir}/{feed.name}"
            )
            for feed in FEEDS
        ]
    raw_streams = read_feeds(spark, inbox_dir, files_per_batch)
    match name:
        case "fact_table":
            return [
                build_fact_upsert_writer(
                    raw_streams, warehouse.zones(), warehouse.fact_table, checkpoint_dir
                )
            ]
        case "distinct_trips":
            return [
                build_trip_dedup_writer(
                    raw_streams, BatchLog(spark, output_dir), checkpoint_dir
                )
            ]
        case "refund_alerts":
            return [
                refund_alerts(raw_streams, BatchLog(spark, output_dir), checkpoint_dir)
            ]
        case "demand_board":
            return [
                build_hourly_demand_writer(
                    raw_streams,
                    HourlyDemandTable(warehouse.zones(), output_dir),
                    checkpoint_dir,
                )
            ]
        case "routed_trips":
            return [
                build_quality_routing_writer(
                    raw_streams,
                    warehouse.zones(),
                    RoutedTrips(spark, output_dir),
                    checkpoint_dir,
                )
            ]
    raise ValueError(f"{name} is not one of the streaming jobs {JOB_NAMES}")
