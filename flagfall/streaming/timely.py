"""Stateful streaming jobs over *on-time* rows: those picked up in their file's month or the month before.

Each feed's files must arrive in month order. A trip's key is then retained until its own feed has
advanced by two months, after which no on-time duplicate can arrive.

State is kept in a table instead of Spark's state store. A query has only one watermark, so either an
idle feed would stall it indefinitely, or it would advance past a lagging feed's rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import truncate_to_hour, month_label, to_month_index
from flagfall.functions.keys import to_decimal_amount
from flagfall.operators.joins import prefilter_by_keys
from flagfall.plans.dimensions import with_zone_names
from flagfall.plans.facts import (
    RIDE_KEY,
    is_revenue_trip,
    with_trip_id,
    select_trip_keys,
)
from flagfall.plans.measures import gross_revenue, total_trips
from flagfall.plans.staging import stage
from flagfall.quality.refunds import REFUND_KEY, is_reversal, refund_amount
from flagfall.sources.feeds import SOURCE_FILE, file_month_number
from flagfall.sources.monthly_table import MonthlyTable
from flagfall.sources.scratch import work_tables
from flagfall.sources.stored_table import StoredTable
from flagfall.streaming.inbox import RawStreams
from flagfall.streaming.sinks import BatchLog, is_replay

HOUR_ZONE_KEY = ("window_start", "window_end", "pu_location_id")
FILE_MONTH_COLUMN = "file_month"

BatchSink = Callable[[DataFrame, int], None]


def stage_on_time_rows(raw_streams: RawStreams) -> DataFrame:
    """Stage both feeds' on-time rows as a single stream, with a numeric ``file_month`` column."""
    staged = stage(raw_streams).withColumn(
        FILE_MONTH_COLUMN, file_month_number(col(SOURCE_FILE))
    )
    return staged.filter(
        (col(FILE_MONTH_COLUMN) - _pickup_month_number()).between(0, 1)
    )


class RecentKeyStore:
    """State table of the keys seen in each feed's two latest months, stored in the checkpoint directory."""

    def __init__(self, keys: DataFrame, checkpoint_dir: str):
        self._keys = keys
        self._checkpoint_dir = checkpoint_dir
        partition_exprs = {"feed": col("taxi_type"), "month": _pickup_month_number()}
        self.table = StoredTable(
            keys.sparkSession, f"{checkpoint_dir}/recent_keys", partition_exprs
        )

    def sightings_to(self, sink: BatchSink) -> DataStreamWriter:
        """Build a writer that sends the sink each batch's keys and the same rides' stored keys, flagged by ``is_new``."""
        writer = self._keys.writeStream.foreachBatch(
            lambda batch, batch_id: self._take(batch, batch_id, sink)
        )
        return writer.option("checkpointLocation", self._checkpoint_dir)

    def _take(self, batch: DataFrame, batch_id: int, sink: BatchSink) -> None:
        """Process a micro-batch. The sink runs before the state update, so a retry sees the same state."""
        table, metadata = self.table, self.table.notes()
        if is_replay(batch_id, metadata.get("last_batch")):
            return
        table.settle()
        latest_months = metadata.get("file_months", {})
        with work_tables(table.spark) as materialize:
            key_columns = batch.drop(FILE_MONTH_COLUMN).columns
            # Partial aggregation collapses duplicates before the shuffle, so even a heavily duplicated record is cheap.
            batch_keys = materialize(
                batch.filter(_is_month_open(latest_months))
                .groupBy(*key_columns)
                .agg(F.max(FILE_MONTH_COLUMN).alias(FILE_MONTH_COLUMN))
            )
            flagged_keys = batch_keys.select(*key_columns, lit(True).alias("is_new"))
            if table.exists():
                stored_keys = prefilter_by_keys(
                    table.scan(table.count_by_partition(batch_keys)),
                    batch_keys,
                    RIDE_KEY,
                    materialize,
                )
                all_keys = flagged_keys.union(
                    stored_keys.select(*key_columns, lit(False))
                )
                flagged_keys = materialize(
                    all_keys.groupBy(*key_columns).agg(
                        bool_and("is_new").alias("is_new")
                    )
                )
            sink(flagged_keys, batch_id)

            for feed, month in (
                batch_keys.groupBy("taxi_type").agg(F.max(FILE_MONTH_COLUMN)).collect()
            ):
                latest_months[feed] = max(month, latest_months.get(feed, month))
            expired_partitions = [
                partition
                for feed, month in latest_months.items()
                for partition in table.partitions_in(f"feed={feed}")
                if int(partition.rpartition("=")[2]) < month - 1
            ]
            new_keys = flagged_keys.filter(
                col("is_new") & _is_month_open(latest_months)
            ).select(*key_columns)
            table.replace(
                new_keys,
                expired_partitions,
                last_batch=batch_id,
                file_months=latest_months,
            )


def build_trip_dedup_writer(
    raw_streams: RawStreams, output: BatchLog, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends each valid, paid trip's id and key to the output exactly once."""
    return _build_first_seen_writer(
        raw_streams,
        lambda trips, batch_id: output.write(with_trip_id(trips), batch_id),
        checkpoint_dir,
    )


def refund_alerts(
    raw_streams: RawStreams, output: BatchLog, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends one alert once a paid trip and its reversal have both arrived, in either order."""

    def write_alerts(flagged_keys: DataFrame, batch_id: int) -> None:
        is_new_pair = (count("*") == 2) & bool_or("is_new")
        pairs = (
            flagged_keys.groupBy(*REFUND_KEY, "amount")
            .agg(is_new_pair.alias("alert"))
            .filter("alert")
        )
        output.write(
            pairs.select(*REFUND_KEY, to_decimal_amount(col("amount")).alias("amount")),
            batch_id,
        )

    transactions = stage_on_time_rows(raw_streams).filter(
        is_reversal() | (is_revenue_trip() & (col("total_amount") > 0))
    )
    transaction_keys = transactions.select(
        *RIDE_KEY,
        refund_amount(),
        is_reversal().alias("is_reversal"),
        FILE_MONTH_COLUMN,
    )
    return RecentKeyStore(transaction_keys, checkpoint_dir).sightings_to(write_alerts)


class HourlyDemandTable:
    """Table of trip counts and revenue per pickup zone and hourly window."""

    def __init__(self, zones: DataFrame, path: str):
        self.zones = zones
        self.table = MonthlyTable(
            zones.sparkSession, path, month_label(col("window_start"))
        )

    def add(self, trips: DataFrame, batch_id: int) -> None:
        """Add a batch of previously uncounted trips. The totals and batch id are committed together."""
        if is_replay(batch_id, self.table.notes().get("last_batch")):
            return
        self.table.settle()
        window_start = truncate_to_hour(col("pickup_datetime"))
        windowed = trips.withColumns(
            {
                "window_start": window_start,
                "window_end": window_start + expr("INTERVAL 1 hour"),
            }
        )
        with work_tables(self.table.spark) as materialize:
            batch_totals = materialize(
                windowed.groupBy(*HOUR_ZONE_KEY).agg(total_trips(), gross_revenue())
            )
            if not self.table.exists():
                self.table.overwrite(batch_totals, last_batch=batch_id)
            elif months := self.table.count_by_month(batch_totals):
                grouped = (
                    self.table.read(months)
                    .unionByName(batch_totals)
                    .groupBy(*HOUR_ZONE_KEY)
                )
                totals = grouped.agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("total_trips", "gross_revenue")
                    ]
                )
                self.table.replace_months(totals, months, last_batch=batch_id)

    def read(self) -> DataFrame:
        """Return the current totals, including the latest hours, with each zone's borough."""
        enriched = with_zone_names(self.table.read(), self.zones, ends=("pu",))
        return enriched.select(
            *HOUR_ZONE_KEY, "pu_borough", "total_trips", "gross_revenue"
        )


def build_hourly_demand_writer(
    raw_streams: RawStreams, demand_table: HourlyDemandTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that adds deduplicated trips to the demand table, updating past hours as late rows arrive."""
    return _build_first_seen_writer(raw_streams, demand_table.add, checkpoint_dir)


def _build_first_seen_writer(
    raw_streams: RawStreams, sink: BatchSink, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that sends each valid, paid trip's key to the sink on its first on-time occurrence."""
    key_store = RecentKeyStore(
        select_trip_keys(
            stage_on_time_rows(raw_streams).filter(is_revenue_trip()), FILE_MONTH_COLUMN
        ),
        checkpoint_dir,
    )
    return key_store.sightings_to(
        lambda flagged_keys, batch_id: sink(flagged_keys.filter("is_new"), batch_id)
    )


def _pickup_month_number() -> Column:
    return to_month_index(col("pickup_datetime"))


def _is_month_open(latest_months: dict[str, int]) -> Column:
    """Return whether a row's pickup month can still receive on-time rows, given each feed's latest file month."""
    feed_conditions = (
        when(col("taxi_type") == feed, _pickup_month_number() >= month - 1)
        for feed, month in latest_months.items()
    )
    return coalesce(*feed_conditions, lit(True))
