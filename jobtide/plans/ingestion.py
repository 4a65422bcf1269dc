"""Ingestion jobs.

A new store at ``output_dir`` is initialised from the log, current table and progress table in
``data_dir``, which are never modified. An existing store resumes from its own tables. Invalid input
is quarantined; with ``strict`` it fails the job before anything is written to the store.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import current_state, event_log, monitoring
from jobtide.operators.joins import BatchScope, with_global_aggregates
from jobtide.operators.pages import split_pages
from jobtide.operators.progress import advance_progress
from jobtide.plans import batches
from jobtide.plans.backlog import Backlog, split_sequence_ranges
from jobtide.session import run_concurrently
from jobtide.sources.scratch import materialize
from jobtide.sources.store import TableStore
from jobtide.sources.tables import (
    CURRENT_ADS,
    DELIVERIES,
    FEED_EVENTS,
    FEED_PAGES,
    FEED_PROGRESS,
    INGEST_RUNS,
    STATE_REQUESTS,
)


class _InjectedFailure(Exception):
    """Raised to simulate a batch failure."""


def ingest_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest landed responses into the log, current state and progress, and summarise every ad.

    If the store has ingested this folder before, only new files are read.
    """
    store = TableStore(spark, output_dir)
    store.starting_from(data_dir, FEED_EVENTS, CURRENT_ADS, FEED_PROGRESS)
    with store.transaction() as tables:
        backlog = Backlog.of_table(tables, FEED_PAGES, data_dir, batches.PAGES)
        batches.ingest_backlog(
            tables, backlog, partial(batches.store_pages, strict=strict)
        )
    return summarise_store(store)


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically append deliveries to the log and update current state, then summarise every ad.

    If the store has ingested this folder before, only new files are read.
    """
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    with store.transaction() as tables:
        backlog = Backlog.of_table(tables, DELIVERIES, data_dir, batches.DELIVERIES)
        batches.ingest_backlog(
            tables, backlog, partial(batches.store_deliveries, strict=strict)
        )
    return summarise_store(store)


def append_source_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append deliveries to the log only, and report each as inserted, duplicate or rejected."""
    store = TableStore(spark, output_dir).starting_from(data_dir, FEED_EVENTS)
    with store.transaction() as tables:
        deliveries = _read_deliveries(spark, data_dir)
        stored_batch = batches.store_events(
            tables, deliveries, strict, with_repeats=True
        )
    return stored_batch.journal.selectExpr(
        "arrival_seq",
        "source_event_id",
        "outcome",
        "kept.event_id",
        "kept.source_job_id AS stored_job_id",
        "kept.payload_hash AS stored_payload_hash",
    )


def merge_current_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply state requests to the current table, and return the table."""
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    with store.transaction() as tables:
        batches.store_requests(tables, STATE_REQUESTS.read(spark, data_dir), strict)
    return store.read(CURRENT_ADS.name)


def organise_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the log and the current table with buckets and Bloom filters, and return the log.

    Data written by the store already has Bloom filters. This adds them to the initial tables, so
    small batches can skip most of that data too, and compacts the folders of earlier batches.
    """
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    with store.transaction() as tables:
        compaction_tasks = (
            partial(tables.compact, table.name) for table in (FEED_EVENTS, CURRENT_ADS)
        )
        return run_concurrently(spark, *compaction_tasks)[0]


def advance_feed_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance each feed's cursor to its last successful response, and return the cursors."""
    store = TableStore(spark, output_dir).starting_from(data_dir, FEED_PROGRESS)
    page_rows = split_pages(FEED_PAGES.read(spark, data_dir))
    with store.transaction() as tables:
        tables.replace(
            FEED_PROGRESS.name,
            advance_progress(tables.read(FEED_PROGRESS.name), page_rows),
        )
    return store.read(FEED_PROGRESS.name).drop("updated_at", "page_seq")


def ingest_in_batches(
    store: TableStore,
    deliveries: DataFrame,
    batch_count: int,
    after_events: Callable[[], None] | None = None,
) -> None:
    """Ingest deliveries in consecutive batches, skipping those processed by a committed batch."""
    pending_seqs = deliveries.select("arrival_seq")
    snapshot = store.snapshot()
    if batches.JOURNAL in snapshot.table_names:
        processed_seqs = batches.PROCESSED_DELIVERIES.numbers(snapshot)
        pending_seqs = pending_seqs.distinct().join(
            processed_seqs, "arrival_seq", "left_anti"
        )
    for in_range, _ in split_sequence_ranges(pending_seqs, "arrival_seq", batch_count):
        with store.transaction() as tables:
            batches.store_deliveries(
                tables, deliveries.where(in_range), after_events=after_events
            )


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = 3,
) -> DataFrame:
    """Simulate a failure between two writes, restart the ingestion, and return the final log.

    The second batch fails after writing its events and before writing its state. The restart uses
    only committed data, and produces the same result as an uninterrupted run.
    """
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    deliveries = _read_deliveries(spark, data_dir)
    batch_numbers = count(1)

    def fail_in_second_batch() -> None:
        if next(batch_numbers) == 2:
            raise _InjectedFailure

    with suppress(_InjectedFailure):
        ingest_in_batches(store, deliveries, batch_count, fail_in_second_batch)
    restarted_store = TableStore(spark, store.root)
    ingest_in_batches(restarted_store, deliveries, batch_count=1)

    pointers = restarted_store.read(CURRENT_ADS.name).selectExpr(
        "latest_event_id AS event_id", "source_job_id", "true AS is_current"
    )
    log = restarted_store.read(FEED_EVENTS.name).join(
        pointers, ["event_id", "source_job_id"], "left"
    )
    return with_global_aggregates(
        log, FEED_EVENTS.read(spark, data_dir), last_id="max(event_id)"
    ).selectExpr(
        "source_event_id",
        "source_job_id",
        "source_status",
        "source_updated_at",
        "ingested_at",
        "payload_hash",
        "coalesce(event_id > last_id, true) AS is_new",
        "coalesce(is_current, false) AS is_current",
    )


def summarise_store(store: TableStore) -> DataFrame:
    """Return each current ad in the store with its referenced event and its event count."""
    tables = store.snapshot()
    return current_state.summarise_ads(
        tables.read(CURRENT_ADS.name), tables.read(FEED_EVENTS.name)
    )


def resolve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored event each state request references, or its reject reason."""
    requests = STATE_REQUESTS.read(spark, data_dir)
    log = FEED_EVENTS.read(spark, data_dir)
    return current_state.resolve_candidates(
        requests, log, BatchScope(requests.count())
    ).selectExpr(
        *requests.columns,
        "candidate.*",
        f"{current_state.CANDIDATE_REJECT_REASON} AS reject_reason",
    )


def state_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the state requests under the ordering policy and return their outcomes."""
    requests = STATE_REQUESTS.read(spark, data_dir)
    log = FEED_EVENTS.read(spark, data_dir)
    current = CURRENT_ADS.read(spark, data_dir)
    request_stats = current_state.Requests.of(requests)
    scope = BatchScope(request_stats.row_count)
    existing_state = current_state.incumbents(
        scope.narrow(current, requests, "source_job_id"), log, scope
    )
    decisions = current_state.resolve_requests(
        requests, request_stats.range_of(log), existing_state, scope
    )
    return current_state.select_request_outcomes(decisions)


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that reuse an event id but differ in content from the retained event."""
    log = FEED_EVENTS.read(spark, data_dir)
    deliveries_with_ids, scope = batches.assign_batch_event_ids(
        _prepare_without_payloads(spark, data_dir), log
    )
    return event_log.find_redelivery_conflicts(
        event_log.classify_deliveries(deliveries_with_ids, log, scope)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingestion run's duration and records received, stored, rejected and applied."""
    log = FEED_EVENTS.read(spark, data_dir)
    current = CURRENT_ADS.read(spark, data_dir)
    prepared = _prepare_without_payloads(spark, data_dir)
    deliveries_with_ids, scope = batches.assign_batch_event_ids(prepared, log, current)
    existing_state = current_state.incumbents(
        scope.narrow(current, prepared, "source_job_id"), log, scope
    )
    decisions = current_state.resolve_deliveries(
        deliveries_with_ids, log, existing_state, scope
    )
    return monitoring.run_metrics(INGEST_RUNS.read(spark, data_dir), decisions)


def run_reliability_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of successful and failed runs, with average and maximum duration."""
    return monitoring.run_reliability_by_day(INGEST_RUNS.read(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return DELIVERIES.read(spark, data_dir)


def _prepare_without_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        event_log.prepare_deliveries(_read_deliveries(spark, data_dir)).drop("payload")
    )
