"""Fault injection helpers that interrupt a job at a chosen journal entry."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from flagfall.sources.storage import Journal


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_journal_entry(entry_number: int = 1) -> Iterator[None]:
    """Raise :class:`Stopped` after rows are written but before the given journal entry commits them."""
    original_record = Journal.record
    entry_counter = itertools.count(1)

    def record_or_stop(journal: Journal, **changes) -> None:
        if next(entry_counter) >= entry_number:
            raise Stopped
        original_record(journal, **changes)

    with mock.patch.object(Journal, "record", record_or_stop):
        yield


def run_with_interruptions(
    job: Callable[[], object], on_interrupt: Callable[[], None]
) -> None:
    """Retry a job until it completes, allowing one more journal entry on each attempt."""
    for attempt in itertools.count(1):
        try:
            with stop_before_journal_entry(attempt):
                job()
        except Stopped:
            on_interrupt()
        else:
            assert attempt > 1, "the job was never stopped"
            return
