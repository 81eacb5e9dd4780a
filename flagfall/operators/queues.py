"""FIFO matching of requests to expiring offers, without a sequential scan of each whole queue.

Events are partitioned into time spans. The only state a span needs from earlier spans is ``taken``: how many
of the offers carried over into it are already matched. Each request increments that count and clamps it between
the number of expired offers and the number of arrived offers. Clamp functions are closed under composition, so
each span is summarized independently, a prefix scan over the summaries gives each span's initial state, and
each span is then matched independently. Ids are shuffled once, and nothing is persisted.

The UDFs are nested functions, so they are pickled by value and run on executors without this library installed.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from flagfall.functions.clock import MICROS_PER_HOUR

SPAN_MICROS = 24 * MICROS_PER_HOUR
# Each span's queues are hashed into enough groups to keep the largest span's groups near this size.
EVENTS_PER_GROUP = 250_000


def span_start(at: Column, span_length: int) -> Column:
    """Round a time in microseconds down to the start of its span."""
    return at - pmod(at, lit(span_length))


def count_splits_for_largest_span(
    df: DataFrame, span: Column | str, rows_per_split: int
) -> int:
    """Return the number of splits of the given size needed for the span with the most rows."""
    return (
        1
        + (df.groupBy(span).count().agg(F.max("count")).head()[0] or 0)
        // rows_per_split
    )


def match_fifo(
    offers: DataFrame,
    requests: DataFrame,
    queue_keys: Sequence[str],
    offer_ttl: int,
    keep_unserved: bool = False,
) -> DataFrame:
    """Match each ``request`` to the earliest available ``offer`` in its queue that is at most ``offer_ttl`` old.

    Both inputs must have the ``queue_keys`` columns, an ``id`` and a time ``at`` in microseconds, all non-null.
    Each input is scanned three times. Requests are processed in time order, and ties on either side are broken
    by lowest id. Extra request columns are passed through. Set ``keep_unserved`` to include unmatched requests.
    """
    at = col("at")
    span_length = max(SPAN_MICROS, offer_ttl)
    active_spans = array_distinct(
        array(span_start(at, span_length), span_start(at + offer_ttl, span_length))
    )
    offer_events = offers.select(
        *queue_keys,
        at,
        "id",
        explode(active_spans).alias("span"),
        lit(True).alias("is_offer"),
    )
    request_events = requests.withColumns(
        {"span": span_start(at, span_length), "is_offer": lit(False)}
    )
    events = request_events.unionByName(offer_events, allowMissingColumns=True)
    group = pmod(
        xxhash64("span", *queue_keys),
        lit(count_splits_for_largest_span(events, "span", EVENTS_PER_GROUP)),
    )
    extra_columns = requests.drop(*queue_keys, "at", "id").columns
    summarize_span, propagate_state, match_span = _build_matching_functions(
        list(queue_keys), extra_columns, offer_ttl, span_length
    )

    def build_schema(*long_columns: str):
        return events.select(
            *queue_keys, *(lit(0).cast("long").alias(name) for name in long_columns)
        ).schema.toNullable()

    times = events.select(*queue_keys, at, "span", "is_offer", group.alias("group"))
    summaries = times.groupBy("span", "group").applyInArrow(
        summarize_span, build_schema("span", "shift", "low", "high")
    )
    initial_states = summaries.groupBy(*queue_keys).applyInArrow(
        propagate_state, build_schema("span", "at", "taken")
    )
    span_groups = (
        events.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("group", group)
        .groupBy("span", "group")
    )
    pairs = span_groups.applyInArrow(
        match_span,
        events.selectExpr(
            "id AS request", "id AS offer", *extra_columns
        ).schema.toNullable(),
    )
    return pairs if keep_unserved else pairs.filter(isnotnull("offer"))


def _build_matching_functions(
    queue_keys: list[str], extra_columns: list[str], offer_ttl: int, span_length: int
) -> tuple[Callable, ...]:
    """Build the Arrow UDFs that summarize a span group, propagate a queue's state and match a span group."""

    def sort_events(events: pa.Table, *tiebreakers: str) -> pa.Table:
        return events.sort_by(
            [(name, "ascending") for name in (*queue_keys, "at", *tiebreakers)]
        )

    def iter_queues(events: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, offer indices and request indices of each queue."""
        is_queue_start = np.arange(len(events)) == 0
        for name in queue_keys:
            is_queue_start[1:] |= pc.not_equal(
                events[name][1:], events[name][:-1]
            ).to_numpy()
        masks = [
            mask.fill_null(False).to_numpy()
            for mask in (events["is_offer"], pc.invert(events["is_offer"]))
        ]
        for start, end in pairwise(
            [*np.flatnonzero(is_queue_start).tolist(), len(events)]
        ):
            yield slice(start, end), *(
                start + mask[start:end].nonzero()[0] for mask in masks
            )

    def assign_offers(
        offer_times: list[int], request_times: list[int], next_offer: int
    ) -> Iterator[int]:
        """Yield the position of the offer matched to each request, or -1 if there is none."""
        for at in request_times:
            next_offer = bisect_left(offer_times, at - offer_ttl, next_offer)
            is_matched = next_offer < len(offer_times) and offer_times[next_offer] <= at
            yield next_offer if is_matched else -1
            next_offer += is_matched

    def summarize_span(events: pa.Table) -> pa.Table:
        events, summaries = sort_events(events), []
        times = events["at"].to_numpy()
        span_end = events["span"][0].as_py() + span_length
        for queue_slice, offer_indices, request_indices in iter_queues(events):
            offer_times, request_times = (
                times[offer_indices].tolist(),
                times[request_indices].tolist(),
            )
            num_carried_in, num_expiring = (
                bisect_left(offer_times, span_end - lookback)
                for lookback in (span_length, offer_ttl)
            )
            if num_expiring < len(offer_times):
                bounds = (
                    sum(
                        pos >= num_expiring
                        for pos in assign_offers(offer_times, request_times, taken)
                    )
                    for taken in (0, num_carried_in)
                )
                summaries.append(
                    (queue_slice.start, len(request_times) - num_expiring, *bounds)
                )
        queue_starts, *clamp_params = np.array(summaries, np.int64).reshape(-1, 4).T
        keys = events.select([*queue_keys, "span"]).take(queue_starts)
        return pa.table(
            [*keys.columns, *clamp_params], [*keys.column_names, "shift", "low", "high"]
        )

    def propagate_state(summaries: pa.Table) -> pa.Table:
        summaries, taken_by_span = summaries.sort_by("span"), {}
        for span, shift, low, high in zip(
            *summaries.select(["span", "shift", "low", "high"]).to_pydict().values()
        ):
            taken_by_span[span + span_length] = min(
                max(taken_by_span.get(span, 0) + shift, low), high
            )
        initial_states = {
            "span": list(taken_by_span),
            "at": list(taken_by_span),
            "taken": list(taken_by_span.values()),
        }
        return pa.table(
            {**{name: summaries[name] for name in queue_keys}, **initial_states}
        )

    def match_span(events: pa.Table) -> pa.Table:
        events = sort_events(events, "id")
        times = events["at"].to_numpy()
        taken = events["taken"].fill_null(0).to_numpy()
        request_rows, offer_rows = [], []
        for queue_slice, offer_indices, request_indices in iter_queues(events):
            positions = assign_offers(
                times[offer_indices].tolist(),
                times[request_indices].tolist(),
                int(taken[queue_slice].sum()),
            )
            offer_lookup = [*offer_indices.tolist(), None]
            request_rows += request_indices.tolist()
            offer_rows += [offer_lookup[pos] for pos in positions]
        requests = events.take(pa.array(request_rows, pa.int64()))
        offer_ids = events["id"].take(pa.array(offer_rows, pa.int64()))
        return pa.table(
            {
                "request": requests["id"],
                "offer": offer_ids,
                **{name: requests[name] for name in extra_columns},
            }
        )

    return summarize_span, propagate_state, match_span
