"""Infer individual cab shifts from trips that have no cab ID."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lower,
    min_by,
    unhex,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import safe_ratio
from flagfall.functions.clock import MICROS_PER_SECOND, from_micros, to_micros
from flagfall.operators.components import connected_components
from flagfall.operators.queues import (
    SPAN_MICROS,
    match_fifo,
    count_splits_for_largest_span,
    span_start,
)
from flagfall.plans.facts import ROUTE_KEY, TIMESTAMP_COLUMNS
from flagfall.sources.scratch import materialize

MAX_WAIT_SECONDS = 3600
# Trips are chained one day at a time, or in shorter spans if any day exceeds this many trips.
TRIPS_PER_SPAN = 500_000

# Aggregate function for each metric, used to roll up trips into legs and legs into shifts.
_SHIFT_AGGS = {
    "trips": "sum",
    "start": "min",
    "end": "max",
    "occupied": "sum",
    "revenue": "sum",
}


def infer_cab_shifts(
    trips: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Chain each feed's trips into shifts, identified by their first trip ID, with time and revenue totals.

    Each pickup is matched FIFO to a dropoff in the same zone within ``max_wait_seconds``; an unmatched pickup
    starts a new shift. Trips with a null timestamp or zone are dropped. A *leg* is the part of a shift within
    one time span. Only legs at a span boundary need to be linked across the cluster.
    """
    trips = trips.dropna(subset=[*TIMESTAMP_COLUMNS, *ROUTE_KEY])
    queue_keys = ["taxi_type", "zone"]
    (pickup, dropoff), max_wait_micros = (
        to_micros(col(time_col)) for time_col in TIMESTAMP_COLUMNS
    ), max_wait_seconds * MICROS_PER_SECOND
    pickups = trips.select(
        "taxi_type",
        "pu_location_id",
        pickup,
        "trip_id",
        dropoff - pickup,
        "total_amount",
    )
    pickups = pickups.toDF(*queue_keys, "at", "id", "occupied", "revenue").selectExpr(
        "*", "taxi_type feed", "at start"
    )
    dropoffs = trips.select("taxi_type", "do_location_id", dropoff, "trip_id").toDF(
        *queue_keys, "at", "id"
    )
    matches = match_fifo(
        dropoffs, pickups, queue_keys, max_wait_micros, keep_unserved=True
    )

    span_micros = SPAN_MICROS // count_splits_for_largest_span(
        trips, span_start(pickup, SPAN_MICROS), TRIPS_PER_SPAN
    )
    span = span_start(col("start"), span_micros)
    legs = materialize(_aggregate_legs(matches, span))
    has_predecessor = isnotnull("follows")
    may_continue = col("end") + max_wait_micros >= span + span_micros
    predecessors = legs.filter(may_continue).selectExpr(
        "last_trip AS follows", "first_trip AS peer"
    )
    edges = (
        legs.filter(has_predecessor)
        .selectExpr("follows", "first_trip AS node")
        .join(predecessors, "follows")
        .drop("follows")
    )
    boundary_legs = legs.filter(has_predecessor | may_continue).join(
        connected_components(edges), expr("first_trip = node"), "left"
    )
    merged_legs = boundary_legs.groupBy(
        "feed", coalesce("component", "first_trip").alias("chain")
    ).agg(
        min_by("first_trip", "start").alias("first_trip"),
        *(
            call_function(agg_func, col(name)).alias(name)
            for name, agg_func in _SHIFT_AGGS.items()
        ),
    )

    occupied_micros = col("occupied")
    shift_micros = col("end") - col("start")
    return merged_legs.unionByName(
        legs.filter(~has_predecessor & ~may_continue), allowMissingColumns=True
    ).select(
        col("first_trip").alias("shift_id"),
        col("feed").alias("taxi_type"),
        col("trips").alias("total_trips"),
        from_micros(col("start")).alias("started_at"),
        from_micros(col("end")).alias("ended_at"),
        (occupied_micros / MICROS_PER_SECOND).alias("occupied_seconds"),
        ((shift_micros - occupied_micros) / MICROS_PER_SECOND).alias("waiting_seconds"),
        safe_ratio(occupied_micros, shift_micros).alias("utilization"),
        col("revenue").alias("gross_revenue"),
    )


def inferred_cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plausible cab shifts inferred from the trips, with waiting time, utilization and revenue."""
    dataset = open_trips(spark, data_dir)
    trips = dataset.facts(
        "trip_id", "taxi_type", *TIMESTAMP_COLUMNS, *ROUTE_KEY, "total_amount"
    )
    # A binary digest sorts in the same order as its hex string and is half the size.
    shifts = infer_cab_shifts(
        dataset.reusable(trips.withColumn("trip_id", unhex("trip_id")))
    )
    return shifts.withColumn("shift_id", lower(F.hex("shift_id")))


def _aggregate_legs(matches: DataFrame, span: Column) -> DataFrame:
    """Return each leg's totals, ``first_trip``, ``last_trip`` and preceding trip (``follows``)."""

    def aggregate_span(trips: pa.Table) -> pa.Table:
        row_idx = np.arange(len(trips))
        prev_idx = (
            pc.index_in(trips["offer"], trips["request"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        first_idx = np.where(prev_idx < 0, row_idx, prev_idx)
        for _ in range(len(trips).bit_length()):
            first_idx = first_idx[first_idx]
        last_idx = row_idx.copy()
        last_idx[prev_idx[prev_idx >= 0]] = -1
        columns = {name: trips[name] for name in ("start", "occupied", "revenue")}
        columns.update(
            leg=first_idx,
            last=last_idx,
            trips=np.ones_like(row_idx),
            end=pc.add(trips["start"], trips["occupied"]),
        )
        legs = (
            pa.table(columns)
            .group_by("leg", use_threads=False)
            .aggregate([("last", "max"), *_SHIFT_AGGS.items()])
        )
        first_trips = trips.take(legs["leg"])
        last_trip_ids = trips["request"].take(legs["last_max"])
        id_columns = {
            "feed": first_trips["feed"],
            "first_trip": first_trips["request"],
            "last_trip": last_trip_ids,
            "follows": first_trips["offer"],
        }
        return pa.table(
            {
                **id_columns,
                **{
                    name: legs[f"{name}_{agg_func}"]
                    for name, agg_func in _SHIFT_AGGS.items()
                },
            }
        )

    dtypes = dict(matches.dtypes)
    id_fields = ", ".join(
        f"{name} {dtypes['request']}" for name in ("first_trip", "last_trip", "follows")
    )
    schema = f"feed string, {id_fields}, trips long, start long, end long, occupied long, revenue {dtypes['revenue']}"
    return (
        matches.withColumn("span", span)
        .groupBy("span", "feed")
        .applyInArrow(aggregate_span, schema)
    )
