"""Streaming data quality checks that route rows with errors to quarantine."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from flagfall.operators.checks import (
    ERROR,
    WARN,
    failed_check_names,
    fails_any,
    with_parent_lookups,
)
from flagfall.plans.facts import is_revenue_trip
from flagfall.plans.measures import row_count
from flagfall.plans.staging import STAGED_COLUMNS, stage
from flagfall.quality.suite import staging_checks
from flagfall.session import run_concurrently
from flagfall.sources.feeds import SOURCE_FILE, Feed
from flagfall.streaming.inbox import RawStreams
from flagfall.streaming.sinks import BatchLog

QUARANTINED = "quarantined"
FILE_OUTCOME_KEY = ("taxi_type", SOURCE_FILE, "outcome")


def with_outcome(feed: Feed, raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Stage and validate raw rows, adding the ``outcome``, ``failed_checks`` and ``is_warned`` columns."""
    checks = staging_checks(feed, zones_df)
    has_error, has_warning = (
        fails_any([check for check in checks if check.severity == severity])
        for severity in (ERROR, WARN)
    )
    outcome = (
        when(has_error, QUARANTINED)
        .when(col("is_invalid_trip"), "invalid")
        .when(is_revenue_trip(), "accepted")
        .otherwise("unpaid")
    )
    return with_parent_lookups(stage({feed: raw_df}), checks).select(
        *STAGED_COLUMNS,
        outcome.alias("outcome"),
        failed_check_names(checks).alias("failed_checks"),
        has_warning.alias("is_warned"),
    )


class RoutedTrips:
    """The three routing sinks: quarantined rows, all other rows, and per-batch counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.quarantine = BatchLog(spark, f"{path}/quarantine")
        self.passed = BatchLog(spark, f"{path}/passed")
        self._counts = BatchLog(spark, f"{path}/counts")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of :func:`with_outcome` rows to the three sinks."""
        is_quarantined = col("outcome") == QUARANTINED
        counts_df = batch_df.groupBy(*FILE_OUTCOME_KEY).agg(
            row_count(), count_if("is_warned").alias("warned_rows")
        )
        dfs_by_sink = {
            self.quarantine: batch_df.filter(is_quarantined),
            self.passed: batch_df.filter(~is_quarantined),
            self._counts: counts_df,
        }
        run_concurrently(
            self.spark,
            [partial(sink.write, df, batch_id) for sink, df in dfs_by_sink.items()],
        )

    def running_counts(self) -> DataFrame:
        """Return cumulative counts of all rows and of rows with warnings, per source file and outcome."""
        grouped_counts = self._counts.read().groupBy(*FILE_OUTCOME_KEY)
        return grouped_counts.agg(
            *[F.sum(name).alias(name) for name in ("row_count", "warned_rows")]
        )


def build_quality_routing_writer(
    raw_streams: RawStreams, zones_df: DataFrame, sink: RoutedTrips, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that routes incoming rows by their staging check results. Late rows are never dropped."""
    routed_df = reduce(
        DataFrame.unionByName,
        [with_outcome(feed, df, zones_df) for feed, df in raw_streams.items()],
    )
    return routed_df.writeStream.foreachBatch(sink.write).option(
        "checkpointLocation", checkpoint_dir
    )
