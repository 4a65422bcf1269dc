"""Streaming ingestion sinks. Each micro-batch runs the same steps as the equivalent batch job.

Batches must arrive ordered by the input's sequence column; rows within a batch may be in any order.
"""

from functools import partial

from jobtide.plans import batches
from jobtide.streaming.sink import Sink


def page_sink(strict: bool = False) -> Sink:
    """Return a sink that updates the event log, current state and feed cursors from responses."""
    return Sink(batches.PAGES, partial(batches.store_pages, strict=strict))


def delivery_sink(strict: bool = False) -> Sink:
    """Return a sink that updates the event log and current state from deliveries."""
    return Sink(batches.DELIVERIES, partial(batches.store_deliveries, strict=strict))


def event_sink(strict: bool = False) -> Sink:
    """Return a sink that appends deliveries to the event log without updating current state."""
    return Sink("events", partial(batches.store_events, strict=strict))


def request_sink(strict: bool = False) -> Sink:
    """Return a sink that applies requests to current state, recording each outcome exactly once."""
    return Sink(batches.REQUESTS, partial(batches.store_requests, strict=strict))
