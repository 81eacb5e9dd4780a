"""Test streaming jobs with incremental file arrivals, checkpoint restarts and simulated crashes."""

import itertools
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagfall.datasets import Warehouse
from flagfall.plans.facts import build_trip_facts
from flagfall.sources.feeds import FEEDS, GREEN, SOURCE_FILE, YELLOW
from flagfall.streaming import tables
from flagfall.streaming.inbox import process_available, follow
from flagfall.streaming.jobs import build_streaming_job
from flagfall.streaming.routing import RoutedTrips
from flagfall.streaming.sinks import BatchLog
from flagfall.streaming.timely import HourlyDemandTable
from flagfall.warehouse.ingest import load_rows
from tests.builders import (
    data_files,
    file_name,
    make_raw_df,
    make_reversal,
    make_staged_df,
    make_trip,
    make_trip_table,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows
from tests.stops import stop_before_journal_entry

JANUARY, FEBRUARY, MARCH = (
    make_trip(f"2024-0{month}-10 02:30:00") for month in (1, 2, 3)
)


class FileStreamHarness:
    """Write input files and run streaming jobs over them, resuming from each job's checkpoint."""

    def __init__(self, warehouse, folder):
        self.warehouse = warehouse
        self.folder = folder
        self.numbers = itertools.count()
        for feed in FEEDS:
            (folder / feed.name).mkdir(parents=True)

    def deliver(self, *trips, feed=YELLOW):
        pq.write_table(
            make_trip_table(trips, feed),
            self.folder / feed.name / f"{next(self.numbers)}.parquet",
        )
        return self

    def writers(self, job_name):
        return build_streaming_job(job_name, str(self.folder), self.warehouse)

    def run(self, job_name):
        process_available(*self.writers(job_name))

    def crash_and_rerun(self, job_name, entry=1):
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stop_before_journal_entry(entry):
            self.run(job_name)
        self.run(job_name)

    def replay_last_batch(self, job_name):
        """Replay the last batch as if Spark had crashed after the sink write but before the checkpoint commit."""
        for commits_dir in (
            self.folder.parent / "warehouse" / "_checkpoints" / job_name
        ).rglob("commits"):
            if batch_ids := [int(path.name) for path in commits_dir.glob("[0-9]*")]:
                (commits_dir / str(max(batch_ids))).unlink()
                (commits_dir / f".{max(batch_ids)}.crc").unlink()
        self.run(job_name)


@pytest.fixture
def warehouse(spark, zones, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    warehouse.publish_zones(zones)
    return warehouse


@pytest.fixture
def inbox(warehouse, tmp_path):
    return FileStreamHarness(warehouse, tmp_path / "inbox")


def test_raw_rows_are_stored_once_when_source_file_spans_batches(
    spark, warehouse, inbox
):
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, [JANUARY]))
    inbox.deliver(JANUARY, FEBRUARY).run("raw_tables")
    inbox.deliver(JANUARY, FEBRUARY, make_trip(None, month="2024-02")).crash_and_rerun(
        "raw_tables"
    )
    files_before = data_files(warehouse.folder.path)
    inbox.replay_last_batch("raw_tables")

    counts_df = warehouse.raw(YELLOW).groupBy(SOURCE_FILE).count()
    assert collect_sorted_tuples(counts_df) == [
        (file_name("2024-01"), 1),
        (file_name("2024-02"), 3),
    ]
    assert data_files(warehouse.folder.path) == files_before


def test_missing_source_file_column_defaults_to_input_file_name(warehouse, inbox):
    pq.write_table(
        make_trip_table([JANUARY]).drop_columns(SOURCE_FILE),
        inbox.folder / "yellow" / file_name("2024-01"),
    )
    inbox.run("raw_tables")
    assert values(warehouse.raw(YELLOW), SOURCE_FILE) == [file_name("2024-01")]


def test_raw_stream_handles_schema_drift_and_compacts_loads(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_COMPACTION", 2)
    inbox.deliver(JANUARY).run("raw_tables")
    drifted_columns = {
        YELLOW.pickup_column: [JANUARY["pickup"]] * 2,
        "file_name": [file_name("2024-02")] * 2,
    }
    drifted_columns |= {
        "passenger_count": [2.0, 1.5],
        "booking_channel": ["app", "street"],
    }
    pq.write_table(
        pa.table(drifted_columns), inbox.folder / "yellow" / "new columns.parquet"
    )
    inbox.run("raw_tables")
    assert collect_sorted_tuples(
        warehouse.raw(YELLOW), "booking_channel", "passenger_count", SOURCE_FILE
    ) == [
        (None, 1, file_name("2024-01")),
        ("app", 2, file_name("2024-02")),
        ("street", None, file_name("2024-02")),
    ]
    assert len(data_files(warehouse.folder / YELLOW.raw_table)) == 1


def test_streamed_fact_table_matches_full_build_with_out_of_order_input(
    spark, zones, warehouse, inbox
):
    first_batch = [{**JANUARY, "month": "2024-03", "tip_amount": 1.0}, FEBRUARY, MARCH]
    second_batch = [
        JANUARY,
        {**FEBRUARY, "trip_distance": 1.0},
        make_trip(None),
        make_trip("2001-01-01 00:00:00", month="2024-01"),
    ]
    inbox.deliver(*first_batch).run("fact_table")
    inbox.deliver(*second_batch).crash_and_rerun("fact_table")
    inbox.replay_last_batch("fact_table")
    assert_same_rows(
        warehouse.facts(),
        build_trip_facts(make_staged_df(spark, first_batch + second_batch), zones),
    )


def test_on_time_trips_are_emitted_exactly_once(spark, warehouse, inbox):
    misdated = make_trip("2037-01-01 00:00:00", month="2024-01")
    just_in_time = make_trip("2024-01-01 00:00:00", month="2024-02")
    without_vendor = {**FEBRUARY, "vendorid": None}
    too_late = make_trip("2024-01-20 00:00:00", month="2024-03")
    inbox.deliver(JANUARY, JANUARY, misdated, make_trip(None), without_vendor).deliver(
        MARCH, feed=GREEN
    )
    inbox.run("distinct_trips")
    inbox.deliver(
        {**JANUARY, "month": "2024-02"}, without_vendor, just_in_time, too_late
    )
    inbox.crash_and_rerun("distinct_trips")

    emitted_df = BatchLog(spark, warehouse.folder / "distinct_trips").read()
    expected = [
        trip["pickup"] for trip in (just_in_time, JANUARY, without_vendor, MARCH)
    ]
    assert sorted(values(emitted_df, "pickup_datetime")) == expected


def test_idle_feed_does_not_block_state_eviction_or_lose_on_time_rows_on_resume(
    spark, warehouse, inbox
):
    monthly_trips = [make_trip(f"2024-0{month}-10 02:30:00") for month in range(1, 7)]
    inbox.deliver(*monthly_trips[:3]).run("distinct_trips")
    inbox.deliver(*monthly_trips[3:]).run("distinct_trips")
    state_path = warehouse.folder / "_checkpoints/distinct_trips/recent_keys"
    assert sorted(values(spark.read.parquet(state_path), "pickup_datetime")) == [
        trip["pickup"] for trip in monthly_trips[4:]
    ]

    inbox.deliver(JANUARY, feed=GREEN).run("distinct_trips")
    inbox.deliver(
        {**JANUARY, "month": "2024-02"}, FEBRUARY, feed=GREEN
    ).crash_and_rerun("distinct_trips", entry=2)
    emitted_df = BatchLog(spark, warehouse.folder / "distinct_trips").read()
    assert collect_sorted_tuples(emitted_df.groupBy("taxi_type").count()) == [
        ("green", 2),
        ("yellow", 6),
    ]


def test_refund_alert_is_emitted_once_regardless_of_arrival_order(
    spark, warehouse, inbox
):
    unpaid = make_trip("2024-02-11 08:00:00", payment_type=3)
    half_refunded = make_trip("2024-02-12 08:00:00")
    alert_log = BatchLog(spark, warehouse.folder / "refund_alerts")
    inbox.deliver(JANUARY, make_reversal(FEBRUARY), unpaid, half_refunded).run(
        "refund_alerts"
    )
    assert alert_log.read().isEmpty()

    inbox.deliver(make_reversal(JANUARY, month="2024-02"), FEBRUARY, FEBRUARY)
    inbox.deliver(
        make_reversal(unpaid), make_reversal(half_refunded, total_amount=-6.0)
    ).crash_and_rerun("refund_alerts")
    inbox.deliver(FEBRUARY, make_reversal(FEBRUARY)).run("refund_alerts")
    expected = [(trip["pickup"], Decimal(12)) for trip in (JANUARY, FEBRUARY)]
    assert (
        collect_sorted_tuples(alert_log.read(), "pickup_datetime", "amount") == expected
    )


def test_hourly_demand_updates_past_hours_and_is_idempotent_on_replay(
    zones, warehouse, inbox
):
    inbox.deliver(MARCH, {**MARCH, "pulocationid": None}).run("demand_board")
    inbox.deliver(
        MARCH, make_trip("2024-03-10 02:59:59", month="2024-04")
    ).crash_and_rerun("demand_board")
    inbox.replay_last_batch("demand_board")

    window_bounds = datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)
    demand_table = HourlyDemandTable(zones, warehouse.folder / "demand_board")
    assert collect_sorted_tuples(demand_table.read()) == [
        (*window_bounds, None, None, 1, 12.0),
        (*window_bounds, 1, "Hill", 2, 24.0),
    ]


def test_rows_are_routed_by_first_matching_outcome(spark, warehouse, inbox):
    malformed_trip = make_trip(vendorid=None, pulocationid=99, fare_amount=0.0)
    inbox.deliver(
        malformed_trip,
        make_trip(fare_amount=0.0, payment_type=3),
        make_trip(trip_type=3),
        feed=GREEN,
    ).run("routed_trips")
    inbox.deliver(
        make_trip(payment_type=None), make_trip(), feed=GREEN
    ).crash_and_rerun("routed_trips")
    inbox.replay_last_batch("routed_trips")

    sink = RoutedTrips(spark, warehouse.folder / "routed_trips")
    assert collect_sorted_tuples(
        sink.running_counts(), "outcome", "row_count", "warned_rows"
    ) == [
        ("accepted", 2, 1),
        ("invalid", 1, 0),
        ("quarantined", 1, 0),
        ("unpaid", 1, 0),
    ]
    assert values(sink.quarantine.read(), "failed_checks") == [
        "not_null:vendor_id,relationships:pu_location_id"
    ]
    assert sink.passed.read().count() == 4


def test_sink_rejects_batches_after_checkpoint_reset(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    batch_log.write(spark.range(1), 5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        batch_log.write(spark.range(1), 0)


def test_follow_stops_all_queries_when_one_fails(spark, inbox):
    writers = inbox.deliver(JANUARY).writers("raw_tables")
    with pytest.raises(
        StreamingQueryException, match="Stopped"
    ), stop_before_journal_entry():
        follow(spark, *writers)
    assert spark.streams.active == []
