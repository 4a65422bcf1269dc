"""Write one batch of pages, deliveries or state requests within a transaction.

Batch and streaming jobs share these steps. Besides the event log, the current table and the
progress table, they maintain these audit tables, none of which contains bodies or payloads:

- ``page_journal``: one row per processed response, with its outcome.
- ``delivery_journal``: each batch's event log and current-state decisions for each delivery.
- ``append_journal``: the equivalent for batches that only append to the log.
- ``request_outcomes``: the outcome of each state request.
- ``quarantine``: one row per rejected page, delivery or state request, with the reject reason.

Input whose sequence number is already in its journal is skipped as a duplicate. Only input at or
below the high-water mark requires a journal lookup.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from jobtide.errors import RejectedInputError
from jobtide.operators import current_state, event_log, pages
from jobtide.operators.constraints import require_passed, verify_progress
from jobtide.operators.joins import BatchScope
from jobtide.operators.monitoring import DELIVERY_COUNTS
from jobtide.operators.progress import advance_progress, upsert_progress
from jobtide.plans.backlog import Backlog
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, Transaction, without_payload
from jobtide.sources.tables import CURRENT_ADS, FEED_EVENTS, FEED_PROGRESS
from jobtide.sources.tally import ObservedMetrics

PAGE_JOURNAL = "page_journal"
JOURNAL = "delivery_journal"
APPEND_JOURNAL = "append_journal"
QUARANTINE = "quarantine"
REQUEST_OUTCOMES = "request_outcomes"

# Keys for tracking processed files. Batch and streaming jobs with the same key share progress.
PAGES = "pages"
DELIVERIES = "deliveries"
REQUESTS = "requests"

_MAX_EVENT_ID_KEY = "highest event id"
_MAX_REQUEST_SEQ_KEY = "highest request"
_QUARANTINE_KEY = ("input_kind", "input_seq", "item_pos")

# Bucket the log permanently if it is under this multiple of the payloads one batch would shuffle.
_BUCKETING_SIZE_RATIO = 4


class StoredBatch(NamedTuple):
    """The journal and quarantine rows written by one batch, with their write metrics."""

    journal: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


class ProcessedInputs(NamedTuple):
    """Tracks the processed ``sequence`` numbers of one input type in a ``journal`` table."""

    journal: str
    sequence: str
    is_own: str = "true"

    def numbers(self, tables: Snapshot) -> DataFrame:
        """Return all processed sequence numbers for this input type."""
        return tables.read(self.journal).where(self.is_own).select(self.sequence)

    def set_aside(
        self, tables: Transaction, rows: DataFrame, scratch: Folder
    ) -> tuple[DataFrame, DataFrame]:
        """Stage minimised input in ``scratch`` and return (all rows, unprocessed rows)."""
        watermark_key = f"highest in {self.journal}"
        watermark = tables.position.get(watermark_key, "NULL")
        late_seq = f"IF({self.sequence} <= {watermark}, {self.sequence}, NULL)"
        metrics = ObservedMetrics(
            unplaced=f"count_if({self.sequence} IS NULL)",
            highest=f"max({self.sequence})",
            behind=f"count({late_seq})",
            first=f"min({late_seq})",
            last=f"max({late_seq})",
        )
        rows = materialize(metrics.of(rows), scratch)
        if metrics["unplaced"]:
            raise RejectedInputError({"null_required": metrics["unplaced"]})
        if metrics["highest"] != metrics["last"]:
            tables.position[watermark_key] = metrics["highest"]
        if not metrics["behind"]:
            return rows, rows
        in_range = col(self.sequence).between(metrics["first"], metrics["last"])
        scope = BatchScope(
            metrics["behind"], stored_rows=tables.rows_written(self.journal)
        )
        processed_seqs = scope.narrow(
            self.numbers(tables).where(in_range), rows.where(in_range), self.sequence
        )
        return rows, materialize(
            rows.join(processed_seqs, self.sequence, "left_anti"), scratch
        )


PROCESSED_PAGES = ProcessedInputs(PAGE_JOURNAL, "page_seq")
PROCESSED_DELIVERIES = ProcessedInputs(
    JOURNAL, "arrival_seq", is_own="feed_name IS NULL"
)
_APPENDED_DELIVERIES = ProcessedInputs(APPEND_JOURNAL, "arrival_seq")


def ingest_backlog(
    tables: Transaction,
    backlog: Backlog,
    store: Callable[[Transaction, DataFrame], StoredBatch],
) -> StoredBatch | None:
    """Write the new files as one batch using ``store``, and mark them as processed."""
    if not backlog.is_due(tables):
        return None
    stored_batch = store(tables, backlog.read())
    backlog.mark_taken(tables)
    return stored_batch


def assign_batch_event_ids(
    prepared: DataFrame, log: DataFrame, current: DataFrame | None = None
) -> tuple[DataFrame, BatchScope]:
    """Assign staged deliveries event ids above those in use, and return them with their scope."""
    arrivals, max_event_id = run_concurrently(
        prepared.sparkSession,
        lambda: event_log.Arrivals.of(prepared),
        lambda: event_log.get_max_event_id(log, current),
    )
    deliveries_with_ids = event_log.assign_delivery_ids(
        prepared, arrivals, max_event_id
    )
    return deliveries_with_ids, BatchScope(arrivals.row_count)


def store_events(
    tables: Transaction,
    deliveries: DataFrame,
    strict: bool = False,
    with_repeats: bool = False,
) -> StoredBatch:
    """Append deliveries to the log without updating current state or feed progress.

    If ``with_repeats`` is set, previously processed deliveries are classified and journalled again.
    """
    with scratch_folder(tables.spark, "batch") as scratch:
        staged, new = _APPENDED_DELIVERIES.set_aside(
            tables, event_log.prepare_deliveries(deliveries), scratch
        )
        prepared = staged if with_repeats else new
        deliveries_with_ids, scope = _assign_event_ids(tables, prepared, scratch)
        decisions = event_log.classify_deliveries(
            deliveries_with_ids, tables.read(FEED_EVENTS.name), scope
        )
        if strict:
            _raise_on_rejects(_get_delivery_rejects(decisions))
        counts = ObservedMetrics(
            **{k: v for k, v in DELIVERY_COUNTS.items() if k.startswith("records_")}
        )
        journal = _journal(tables, APPEND_JOURNAL, counts.of(decisions))
        _, rejects = run_concurrently(
            tables.spark,
            lambda: _append_events(tables, deliveries_with_ids, journal, scope),
            lambda: _quarantine_rejects(
                tables, _get_delivery_rejects(journal), prepared is not new
            ),
        )
    return StoredBatch(journal, rejects, counts.values)


def store_deliveries(
    tables: Transaction,
    deliveries: DataFrame,
    strict: bool = False,
    after_events: Callable[[], None] | None = None,
) -> StoredBatch:
    """Append deliveries to the log and update the current table.

    ``after_events`` is a fault injection hook called between the two writes.
    """
    with scratch_folder(tables.spark, "batch") as scratch:
        prepared = event_log.prepare_deliveries(deliveries)
        _, new = PROCESSED_DELIVERIES.set_aside(tables, prepared, scratch)
        return _store_prepared(tables, new, scratch, strict, after_events=after_events)


def store_pages(
    tables: Transaction,
    responses: DataFrame,
    strict: bool = False,
    layout: pages.FeedLayout = pages.DEFAULT_LAYOUT,
) -> StoredBatch:
    """Write the items of accepted pages as events and state before advancing the cursors."""
    with scratch_folder(tables.spark, "batch") as scratch:
        _, new = PROCESSED_PAGES.set_aside(
            tables, pages.split_pages(responses, layout), scratch
        )
        return store_split_pages(tables, new, scratch, strict)


def store_split_pages(
    tables: Transaction,
    new: DataFrame,
    scratch: Folder,
    strict: bool,
    due: DataFrame | None = None,
) -> StoredBatch:
    """Like :func:`store_pages`, but for ``new`` pages that are already split and staged.

    If ``due`` is given, all of its pages are processed, including any processed before. They update
    the cursors regardless of their ``page_seq``.
    """
    page_rows = new if due is None else due
    items = pages.extract_deliveries(page_rows)
    page_rejects = _get_page_rejects(page_rows)
    stored_batch = _store_prepared(
        tables, items, scratch, strict, page_rejects, has_repeats=page_rows is not new
    )
    progress = advance_progress(
        tables.read(FEED_PROGRESS.name), page_rows, all_are_new=page_rows is due
    )
    run_concurrently(
        tables.spark,
        lambda: tables.replace(FEED_PROGRESS.name, progress),
        lambda: _journal(tables, PAGE_JOURNAL, pages.extract_responses(new).distinct()),
    )
    return stored_batch


def store_requests(
    tables: Transaction, requests: DataFrame, strict: bool = False
) -> StoredBatch:
    """Apply state requests to the current table, and record each outcome once."""
    request_stats = current_state.Requests.of(requests)
    log = request_stats.range_of(tables.read(FEED_EVENTS.name))
    requests = _filter_pending_requests(tables, requests, request_stats)
    with scratch_folder(tables.spark, "batch") as scratch:
        scope = _build_batch_scope(tables, request_stats.row_count, scratch)
        existing_state = _get_existing_state(tables, requests, scope)
        decisions = current_state.resolve_requests(requests, log, existing_state, scope)
        if strict:
            _raise_on_rejects(_get_request_rejects(decisions))
        counts = ObservedMetrics(**_build_accepted_aggregates("changed"))
        decisions = _journal(tables, REQUEST_OUTCOMES, counts.of(decisions))
    changed_rows = _build_current_rows_from_log(
        tables, current_state.get_changed_pointers(decisions), counts, scope
    )
    _, rejects = run_concurrently(
        tables.spark,
        lambda: _upsert_current(tables, changed_rows, scope),
        lambda: _quarantine_rejects(tables, _get_request_rejects(decisions)),
    )
    return StoredBatch(decisions, rejects, {"requests_accepted": counts["accepted"]})


def store_cursors(tables: Transaction, cursors: DataFrame) -> None:
    """Upsert cursors manually to register or rewind a feed. Invalid rows raise an error."""
    require_passed(verify_progress(cursors))
    tables.replace(
        FEED_PROGRESS.name, upsert_progress(tables.read(FEED_PROGRESS.name), cursors)
    )


def _build_batch_scope(tables: Snapshot, row_count: int, scratch: Folder) -> BatchScope:
    return BatchScope(row_count, scratch, tables.rows_written(FEED_EVENTS.name))


def _assign_event_ids(
    tables: Transaction, prepared: DataFrame, scratch: Folder
) -> tuple[DataFrame, BatchScope]:
    """Like :func:`assign_batch_event_ids`, but only a store's first batch scans for the max id."""

    def get_max_id() -> int:
        if _MAX_EVENT_ID_KEY in tables.position:
            return tables.position[_MAX_EVENT_ID_KEY]
        table_names = (
            name
            for name in (FEED_EVENTS.name, CURRENT_ADS.name)
            if name in tables.table_names
        )
        return event_log.get_max_event_id(*map(tables.read, table_names))

    compute_arrival_stats = partial(event_log.Arrivals.of, prepared)
    arrivals, max_event_id = run_concurrently(
        tables.spark, compute_arrival_stats, get_max_id
    )
    tables.position[_MAX_EVENT_ID_KEY] = arrivals.last_id(max_event_id)
    deliveries_with_ids = event_log.assign_delivery_ids(
        prepared, arrivals, max_event_id
    )
    return deliveries_with_ids, _build_batch_scope(tables, arrivals.row_count, scratch)


def _filter_pending_requests(
    tables: Transaction, requests: DataFrame, request_stats: current_state.Requests
) -> DataFrame:
    """Drop requests with a stored outcome. Batches above the high-water mark skip the lookup."""
    if not request_stats.row_count:
        return requests
    watermark = tables.position.get(_MAX_REQUEST_SEQ_KEY, request_stats.first - 1)
    tables.position[_MAX_REQUEST_SEQ_KEY] = max(watermark, request_stats.last)
    if request_stats.first > watermark:
        return requests
    in_range = col("request_seq").between(request_stats.first, request_stats.last)
    return requests.join(
        tables.read(REQUEST_OUTCOMES).where(in_range), requests.columns, "left_anti"
    )


def _get_existing_state(
    tables: Snapshot, batch: DataFrame, scope: BatchScope
) -> DataFrame:
    filter_to_batch = scope.only(batch, "source_job_id")
    affected_ads = tables.read(
        CURRENT_ADS.name, lambda rows: filter_to_batch(without_payload(rows))
    )
    return current_state.incumbents(affected_ads, tables.read(FEED_EVENTS.name), scope)


def _store_prepared(
    tables: Transaction,
    prepared: DataFrame,
    scratch: Folder,
    strict: bool,
    *other_rejects: DataFrame,
    has_repeats: bool = False,
    after_events: Callable[[], None] | None = None,
) -> StoredBatch:
    def get_all_rejects(decisions: DataFrame) -> DataFrame:
        state_reject_reason = f"IF({current_state.IS_REFUSED}, operation, NULL)"
        delivery_rejects = _get_delivery_rejects(
            decisions, reason=f"coalesce(reject_reason, {state_reject_reason})"
        )
        return reduce(DataFrame.union, other_rejects, delivery_rejects)

    deliveries_with_ids, scope = _assign_event_ids(tables, prepared, scratch)
    log = tables.read(FEED_EVENTS.name)
    existing_state = _get_existing_state(tables, prepared, scope)
    decisions = current_state.resolve_deliveries(
        deliveries_with_ids, log, existing_state, scope
    )
    if strict:
        _raise_on_rejects(get_all_rejects(decisions))
    counts = ObservedMetrics(
        **DELIVERY_COUNTS,
        **_build_accepted_aggregates("changed AND kept.origin = 'log'"),
    )
    failure_counts = ObservedMetrics(pages_failed="count_if(input_kind = 'page')")
    journal = _journal(tables, JOURNAL, counts.of(decisions))

    def write_events_then_state() -> None:
        pointers = current_state.get_changed_pointers(journal)
        rows_from_log = (
            [_build_current_rows_from_log(tables, pointers, counts, scope)]
            if counts["accepted"]
            else []
        )
        appended_events = _append_events(tables, deliveries_with_ids, journal, scope)
        if after_events:
            after_events()
        rows_from_batch = current_state.build_current_rows(
            pointers, [appended_events], replace(scope, stored_rows=0)
        )
        _upsert_current(
            tables, reduce(DataFrame.union, rows_from_log, rows_from_batch), scope
        )

    _, rejects = run_concurrently(
        tables.spark,
        write_events_then_state,
        lambda: _quarantine_rejects(
            tables, failure_counts.of(get_all_rejects(journal)), has_repeats
        ),
    )
    return StoredBatch(
        journal,
        rejects,
        failure_counts.values | {k: counts[k] for k in DELIVERY_COUNTS},
    )


def _build_accepted_aggregates(condition: str) -> dict[str, str]:
    """Build count and event id range aggregates for decisions that make a stored event current."""
    event_id_expr = f"IF({condition}, current_event_id, NULL)"
    return {
        "accepted": f"count({event_id_expr})",
        "oldest": f"min({event_id_expr})",
        "newest": f"max({event_id_expr})",
    }


def _build_current_rows_from_log(
    tables: Transaction, pointers: DataFrame, counts: ObservedMetrics, scope: BatchScope
) -> DataFrame:
    """Build the current rows that reference accepted events already in the log."""

    def is_in_range(id_col: str) -> Column:
        return col(id_col).between(counts["oldest"], counts["newest"])

    scope = replace(scope, row_count=counts["accepted"])
    if not scope.is_small(pointers):
        unbucketed_log = tables.unbucketed(FEED_EVENTS.name)
        in_range_count, total_count = unbucketed_log.select(
            count_if(is_in_range("event_id")), count("*")
        ).first()
        if in_range_count * _BUCKETING_SIZE_RATIO > total_count:
            tables.bucket(FEED_EVENTS.name)
    parts = [
        part.where(is_in_range("event_id")) for part in tables.parts(FEED_EVENTS.name)
    ]
    return current_state.build_current_rows(
        pointers.where(is_in_range("latest_event_id")), parts, scope
    )


def _append_events(
    tables: Transaction,
    deliveries_with_ids: DataFrame,
    journal: DataFrame,
    scope: BatchScope,
) -> DataFrame:
    events = event_log.get_new_events(deliveries_with_ids, journal)
    return tables.append(FEED_EVENTS.name, events, scope.rows_to_bucket(events))


def _upsert_current(tables: Transaction, rows: DataFrame, scope: BatchScope) -> None:
    tables.upsert(
        CURRENT_ADS.name, rows, CURRENT_ADS.unique, None, scope.rows_to_bucket(rows)
    )


def _journal(tables: Transaction, name: str, decisions: DataFrame) -> DataFrame:
    return tables.append(name, decisions.withColumn("batch_no", lit(tables.version)))


def _quarantine_rejects(
    tables: Transaction, rejects: DataFrame, has_repeats: bool = False
) -> DataFrame:
    if has_repeats:
        return tables.upsert(QUARANTINE, rejects, _QUARANTINE_KEY)
    return tables.append(QUARANTINE, rejects)


def _raise_on_rejects(rejects: DataFrame) -> None:
    counts = dict(rejects.groupBy("reason").count().collect())
    if counts:
        raise RejectedInputError(counts)


def _get_page_rejects(page_rows: DataFrame) -> DataFrame:
    failed_responses = (
        pages.extract_responses(page_rows).where(f"NOT {pages.IS_SUCCESS}").distinct()
    )
    return _to_quarantine_rows(failed_responses, "'page'", "page_seq", "outcome")


def _get_delivery_rejects(
    decisions: DataFrame, reason: str = "reject_reason"
) -> DataFrame:
    return _to_quarantine_rows(
        decisions, "nvl2(feed_name, 'item', 'delivery')", "arrival_seq", reason
    )


def _get_request_rejects(decisions: DataFrame) -> DataFrame:
    rejected_requests = decisions.where(current_state.IS_REFUSED)
    return _to_quarantine_rows(
        rejected_requests, "'request'", "request_seq", "operation"
    )


def _to_quarantine_rows(
    rows: DataFrame, kind: str, seq_col: str, reason: str
) -> DataFrame:
    defaults = {
        "item_pos": "0",
        "source_event_id": "string(NULL)",
        "source_job_id": "string(NULL)",
    }
    input_columns = rows.columns
    return rows.selectExpr(
        f"{kind} AS input_kind",
        f"{seq_col} AS input_seq",
        *(
            name if name in input_columns else f"{value} AS {name}"
            for name, value in defaults.items()
        ),
        f"{reason} AS reason",
    ).where("reason IS NOT NULL")
