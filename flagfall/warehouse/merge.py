"""Merge trips into the fact table while rewriting as few daily partitions as possible."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from flagfall.operators.joins import can_broadcast_rows, broadcast_by_row_count
from flagfall.operators.sieves import build_membership_filter, split_by_membership
from flagfall.plans.facts import RIDE_KEY, is_revenue_trip, precedence
from flagfall.sources.monthly_table import MonthlyTable
from flagfall.sources.scratch import (
    Materializer,
    materialize_partitioned,
    work_folder,
    work_tables,
)
from flagfall.sources.stored_table import mark_shuffle_free
from flagfall.warehouse.days import build_facts_by_day, materialize_facts

log = logging.getLogger(__name__)

# Flags incoming trips whose daily partition already exists in the table.
_IS_LATE_COLUMN = "is_late"


def merge_trips(
    table: MonthlyTable, staged: DataFrame, zones: DataFrame, **metadata: Any
) -> None:
    """Upsert staged rows into the fact table; a stored trip is only replaced by a row with higher precedence.

    Merges are idempotent and order-independent. The pickup time is part of the trip id,
    so only the daily partitions of the incoming rows are read.
    """
    if not table.exists():
        table.overwrite(build_facts_by_day(table, staged, zones), **metadata)
        return
    table.settle()
    incoming_counts = table.count_by_partition(staged.filter(is_revenue_trip()))
    log.info(
        "merging %d paid rows of %d days",
        sum(incoming_counts.values()),
        len(incoming_counts),
    )
    # Most incoming trips go to new partitions and cannot match a stored trip. Only the final write reads them.
    late_counts = {
        day: count for day, count in incoming_counts.items() if table.folder.has(day)
    }
    with work_folder(table.spark) as work_dir, work_tables(table.spark) as materialize:

        def materialize_by_late_flag(trips: DataFrame) -> DataFrame:
            return materialize_partitioned(
                table.belonging_in(trips, late_counts, _IS_LATE_COLUMN),
                _IS_LATE_COLUMN,
                work_dir,
            )

        incoming = materialize_facts(
            table,
            staged,
            zones,
            materialize_by_late_flag,
            table.spread_for(incoming_counts),
        )
        late_trips, new_partition_trips = (
            incoming.filter(col(_IS_LATE_COLUMN) == is_late).drop(_IS_LATE_COLUMN)
            for is_late in (True, False)
        )
        conflicts = materialize(
            _resolve_merge_conflicts(
                table.scan(late_counts),
                late_trips,
                sum(late_counts.values()),
                materialize,
            )
        )
        rejected = conflicts.filter(~col("is_replaced"))
        replaced = conflicts.filter("is_replaced")
        accepted = _exclude_trips(late_trips, rejected, rejected.count(), materialize)
        apply_changes(
            table,
            mark_shuffle_free(new_partition_trips).unionByName(accepted),
            replaced,
            **metadata
        )


def apply_changes(
    table: MonthlyTable, added: DataFrame, removed: DataFrame, **metadata: Any
) -> None:
    """Delete ``removed`` (by ``trip_id`` and pickup time) and insert ``added`` in one commit. Updates appear in both.

    Each daily partition with deletes is rewritten once, by the tasks that read it. Inserts go to an additional file.
    """
    table.settle()
    delete_counts = table.count_by_partition(removed)
    log.info("rewriting %d days that lose or correct trips", len(delete_counts))
    with work_tables(table.spark) as materialize:
        retained_trips = _exclude_trips(
            table.scan(delete_counts).drop(*table.levels),
            removed,
            sum(delete_counts.values()),
            materialize,
        )
        table.replace(
            retained_trips.unionByName(added, allowMissingColumns=True),
            delete_counts,
            **metadata
        )


def _exclude_trips(
    facts: DataFrame,
    excluded: DataFrame,
    max_excluded_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Anti-join fact rows clustered by day against ``excluded``, shuffling only the rows that require it."""
    excluded_ids = excluded.select("trip_id")
    id_hash = xxhash64("trip_id")
    if can_broadcast_rows(max_excluded_rows):
        return mark_shuffle_free(
            facts.join(broadcast(excluded_ids), "trip_id", "left_anti")
        )
    candidates, unmatched = split_by_membership(
        facts, id_hash, materialize(build_membership_filter(excluded_ids, id_hash))
    )
    return mark_shuffle_free(unmatched).unionByName(
        candidates.join(excluded_ids, "trip_id", "left_anti"), allowMissingColumns=True
    )


def _resolve_merge_conflicts(
    stored: DataFrame,
    incoming: DataFrame,
    max_incoming_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return stored trips that match an incoming row, with ``is_replaced`` set if that row takes precedence."""
    if not can_broadcast_rows(max_incoming_rows):
        ride_hash = xxhash64(*RIDE_KEY)
        # Prefilter before the join: late rows span many partitions but match very few of the trips in them.
        stored, _ = split_by_membership(
            stored, ride_hash, materialize(build_membership_filter(incoming, ride_hash))
        )
        stored_hashes, incoming_hashes = (
            df.select(ride_hash.alias("ride")) for df in (stored, incoming)
        )
        resent_filter = materialize(
            build_membership_filter(
                stored_hashes.join(incoming_hashes, "ride", "left_semi"), col("ride")
            )
        )
        stored, incoming = (
            split_by_membership(df, ride_hash, resent_filter)[0]
            for df in (stored, incoming)
        )
    incoming_precedence = incoming.select("trip_id", precedence().alias("bid"))
    matched = stored.join(
        broadcast_by_row_count(incoming_precedence, max_incoming_rows), "trip_id"
    )
    return matched.select(
        "trip_id", "pickup_datetime", (col("bid") > precedence()).alias("is_replaced")
    )
