"""Sweep-line algorithms over event time.

Events are pre-aggregated per timestamp and partitioned into time spans that are processed
independently, so neither a hot key nor a hot timestamp ends up in a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from flagfall.functions.arithmetic import integer_divide
from flagfall.functions.clock import MICROS_PER_SECOND, to_micros
from flagfall.operators.joins import null_safe_join
from flagfall.sources.scratch import materialize

# Longer spans replicate fewer events across span boundaries, but give each task more to sort.
HORIZONS_PER_SPAN = 6
# Ticks are bucketed into steps, which bounds the rows in a span's task at any tick resolution.
STEPS_PER_HORIZON = 3600


def compute_time_to_next_event(events: DataFrame, key: str, horizon: int) -> DataFrame:
    """Compute the time from each event to the next target event with the same key (a forward as-of join).

    ``events`` must have the key, a non-negative integer ``tick`` and ``is_target``. Returns one row per
    key and tick that has non-target events, with their ``count`` and the ``wait`` in ticks until the
    first strictly later target. ``wait`` is null if there is no target within the horizon.
    """
    step = col("step")
    ticks_per_step = max(1, horizon // STEPS_PER_HORIZON)
    lookahead = horizon // ticks_per_step + 1
    tick_counts = events.groupBy(
        key, "tick", integer_divide("tick", ticks_per_step).alias("step")
    ).agg(
        count_if(~col("is_target")).alias("count"),
        when(F.max("is_target"), col("tick")).alias("target"),
    )
    tick_counts = materialize(tick_counts)

    span = integer_divide(step, HORIZONS_PER_SPAN * lookahead)
    span_ids = when(
        step % (HORIZONS_PER_SPAN * lookahead) < lookahead, array(span, span - 1)
    ).otherwise(array(span))
    steps = (
        tick_counts.groupBy(key, step)
        .agg(F.min("target").alias("target"))
        .withColumn("span", explode(span_ids))
    )
    steps = steps.withColumn("in_later_step", _next_target("step", "span", key)).filter(
        col("span") == span
    )

    source_ticks = tick_counts.withColumn(
        "in_own_step", _next_target("tick", "step", key)
    ).filter(col("count") > 0)
    source_ticks = null_safe_join(
        source_ticks, steps.select(key, step, "in_later_step"), [key, "step"]
    )
    wait = coalesce("in_own_step", "in_later_step") - col("tick")
    return source_ticks.select(
        key, "tick", "count", when(wait <= horizon, wait).alias("wait")
    )


def _next_target(order_by: str, *group: str) -> Column:
    later_rows_window = (
        Window.partitionBy(*group)
        .orderBy(desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("target").over(later_rows_window)


def compute_daily_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Compute the peak number of concurrent half-open intervals for each ``day`` on which one starts.

    Returns the key, ``day``, the number ``started`` that day, the ``peak`` and its earliest timestamp
    ``peak_at``. Intervals that started on earlier days count until they end.

    Each time segment is summarized by its ``net`` change in open intervals and the maximum of its
    running total, ``high``. Timestamps are rolled up to seconds and then to days, so only one row per
    day has to be sorted across a key's full history.
    """
    boundary_events = _to_boundary_events(intervals, key, start, end)
    first_at = col("first_at")
    seconds = _merge_segments(
        boundary_events, key, integer_divide(to_micros(first_at), MICROS_PER_SECOND)
    )
    days = _merge_segments(seconds, key, first_at.cast("date"))
    days = days.withColumn("opening", _opening(Window.partitionBy(key)))

    midnight = col("span").cast("timestamp_ntz")
    peaks_at_midnight = (col("first_at") > midnight) & (col("high") <= 0)
    return days.filter(col("started") > 0).select(
        key,
        col("span").alias("day"),
        "started",
        (col("opening") + when(peaks_at_midnight, 0).otherwise(col("high"))).alias(
            "peak"
        ),
        when(peaks_at_midnight, midnight).otherwise(col("high_at")).alias("peak_at"),
    )


def _to_boundary_events(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Build the finest-grained segments: one per key and timestamp at which an interval starts or ends."""
    deltas = {start: 1, end: -1}
    boundaries = [
        struct(col(name).alias("first_at"), lit(delta).alias("step"))
        for name, delta in deltas.items()
    ]
    grouped = intervals.select(key, inline(array(*boundaries))).groupBy(key, "first_at")
    counts = grouped.agg(
        F.sum("step").alias("net"), count_if(col("step") > 0).alias("started")
    )
    return counts.withColumns({"high": col("net"), "high_at": col("first_at")})


def _merge_segments(segments: DataFrame, key: str, span: Column) -> DataFrame:
    """Roll segments up to one per key and ``span``. Ties on ``high`` resolve to the earliest timestamp."""
    level = _opening(Window.partitionBy("span", key)) + col("high")
    with_levels = segments.withColumn("span", span).withColumn("level", level)
    return with_levels.groupBy("span", key).agg(
        F.min("first_at").alias("first_at"),
        F.sum("net").alias("net"),
        F.sum("started").alias("started"),
        F.max("level").alias("high"),
        F.min(struct(-col("level"), "high_at"))["high_at"].alias("high_at"),
    )


def _opening(group: WindowSpec) -> Column:
    """Return the running total of ``net`` over the preceding segments in the window partition."""
    return F.sum("net").over(
        group.orderBy("first_at").rowsBetween(Window.unboundedPreceding, 0)
    ) - col("net")
