"""Maintain one current row per advertisement, updated only by a strictly newer event.

This differs from "latest timestamp wins": ties keep the existing event, and an ad whose current
event has a null source timestamp is never updated. Requests are resolved with sequential semantics
but without a loop. At any point, the current event is the ad's first event if its timestamp is
null, and otherwise the earliest arrival with the latest timestamp so far. Both are running
aggregates.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtide.errors import RejectedInputError
from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.functions.text import has_content
from jobtide.operators.event_log import classify_deliveries
from jobtide.operators.joins import BatchScope, salted_join
from jobtide.operators.running import OrderedGroups, first_before, max_before

IS_REFUSED = "operation IN ('event_not_found', 'unusable_status', 'broken_state')"

CANDIDATE_REJECT_REASON = first_match(
    {
        "event_not_found": "candidate IS NULL",
        "unusable_status": f"NOT {has_content('candidate.source_status')}",
    }
)

# The first match wins. If none matches, the timestamps are equal or one of them is null.
_OPERATIONS = {
    "created": "incumbent IS NULL",
    "broken_state": "incumbent.event_id IS NULL",
    "unchanged": "offer.event_id = incumbent.event_id",
    "updated": "offer.updated_at > incumbent.updated_at",
    "stale_event_ignored": "offer.updated_at < incumbent.updated_at",
}


class Requests(NamedTuple):
    """Statistics for a request batch: row count, sequence range and candidate event id range."""

    row_count: int
    first: int | None
    last: int | None
    oldest_event: int | None
    newest_event: int | None

    @classmethod
    def of(cls, requests: DataFrame) -> "Requests":
        """Compute batch statistics, rejecting the batch if any ``request_seq`` is null."""
        null_count, *stats = requests.selectExpr(
            "count_if(request_seq IS NULL)",
            "count(*)",
            "min(request_seq)",
            "max(request_seq)",
            "min(candidate_event_id)",
            "max(candidate_event_id)",
        ).first()
        if null_count:
            raise RejectedInputError({"null_required": null_count})
        return cls(*stats)

    def range_of(self, log: DataFrame) -> DataFrame:
        """Filter the log to the requested id range. Ids grow over time, enabling file skipping."""
        return log.where(col("event_id").between(self.oldest_event, self.newest_event))


def resolve_candidates(
    requests: DataFrame, log: DataFrame, scope: BatchScope
) -> DataFrame:
    """Join each request to the logged event it references, added as the struct ``candidate``.

    The struct is null if the event is missing or belongs to another ad.
    """
    events = log.selectExpr(
        "event_id AS candidate_event_id",
        "source_job_id",
        "struct(source_status, source_updated_at, ingested_at) AS candidate",
    )
    requested_events = scope.shuffled(
        scope.narrow(events, requests, "candidate_event_id")
    )
    join = salted_join if scope.may_be_skewed(requests) else DataFrame.join
    return join(
        requests, requested_events, ["source_job_id", "candidate_event_id"], "left"
    )


def incumbents(touched: DataFrame, log: DataFrame, scope: BatchScope) -> DataFrame:
    """Return the initial state from ``touched``, the current table filtered to the batch's ads.

    The source timestamp comes from the referenced event, not the row's denormalised copy. If the
    ad has no such event, ``offer.event_id`` is null.
    """
    rows = touched.selectExpr(
        "source_job_id", "latest_event_id", "first_seen_at", "last_seen_at"
    )
    events = log.selectExpr(
        "source_job_id", "event_id AS latest_event_id", "event_id", "source_updated_at"
    )
    referenced_events = scope.shuffled(scope.narrow(events, rows, "latest_event_id"))
    state_expr = _build_candidate_struct(
        "event_id", "source_updated_at", "first_seen_at", "last_seen_at"
    )
    return rows.join(
        referenced_events, ["source_job_id", "latest_event_id"], "left"
    ).select("source_job_id", *aliased_columns(offer=state_expr))


def classify_changes(
    candidates: DataFrame,
    initial_state: DataFrame,
    requests: DataFrame,
    scope: BatchScope,
) -> DataFrame:
    """Classify candidates in ``request_seq`` order, starting from ``initial_state``.

    Adds the ``operation``, a ``changed`` flag, the resulting current event and, for changes, the
    first and last seen timestamps. ``requests`` is a cheap-to-scan table of the candidates'
    ``source_job_id`` and ``request_seq``, used to detect skewed keys.
    """
    seen_at = "candidate.ingested_at"
    candidate_expr = _build_candidate_struct(
        "candidate_event_id", "candidate.source_updated_at", seen_at, seen_at
    )
    valid_candidate = f"IF(fault IS NULL, {candidate_expr}, NULL)"
    incoming = candidates.select(
        "*", *aliased_columns(fault=CANDIDATE_REJECT_REASON, offer=valid_candidate)
    ).drop("candidate")
    # Stored rows have no request_seq, so they sort first; timestamp ties go to the earliest row.
    precedence = "struct(offer.updated_at, request_seq IS NULL, ~request_seq, offer)"
    operation = first_match(_OPERATIONS, otherwise="'ordering_unresolved'")
    next_state = (
        f"CASE WHEN changed THEN offer WHEN NOT {IS_REFUSED} THEN incumbent END"
    )
    combined = scope.reusable(
        incoming.unionByName(initial_state, allowMissingColumns=True)
    )
    return (
        OrderedGroups.of(
            combined, ["source_job_id"], ["request_seq"], requests, scope.row_count
        )
        .with_running(origin=first_before("offer"), latest=max_before(precedence))
        .to_frame()
        .where("request_seq IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                incumbent="IF(origin.updated_at IS NULL, origin, latest.offer)"
            ),
        )
        .selectExpr(
            *(column for column in candidates.columns if column != "candidate"),
            f"coalesce(fault, {operation}) AS operation",
            "operation IN ('created', 'updated') AS changed",
            f"({next_state}).event_id AS current_event_id",
            f"({next_state}).updated_at AS current_source_updated_at",
            "IF(changed, coalesce(origin, offer).first_seen_at, NULL) AS first_seen_at",
            "IF(changed, greatest(origin.last_seen_at, offer.last_seen_at), NULL) AS last_seen_at",
        )
    )


def resolve_requests(
    requests: DataFrame, log: DataFrame, initial_state: DataFrame, scope: BatchScope
) -> DataFrame:
    """Resolve each request to set a logged event as an ad's current event."""
    candidates = resolve_candidates(requests, log, scope)
    return classify_changes(candidates, initial_state, requests, scope)


def resolve_deliveries(
    deliveries: DataFrame, log: DataFrame, initial_state: DataFrame, scope: BatchScope
) -> DataFrame:
    """Classify each delivery against the log, then resolve its logged event as an ad update."""
    candidates = classify_deliveries(deliveries, log, scope).selectExpr(
        "*",
        "delivery_id AS request_seq",
        "kept.event_id AS candidate_event_id",
        "IF(kept.source_job_id = source_job_id, kept, NULL) AS candidate",
    )
    requests = deliveries.selectExpr("source_job_id", "delivery_id AS request_seq")
    return classify_changes(candidates, initial_state, requests, scope)


def select_request_outcomes(decisions: DataFrame) -> DataFrame:
    """Select the outcome columns returned to the requester."""
    return decisions.selectExpr(
        "request_seq",
        "source_job_id",
        "candidate_event_id",
        "operation",
        "current_event_id",
        "current_source_updated_at",
        "changed",
    )


def get_changed_pointers(decisions: DataFrame) -> DataFrame:
    """Return the new event id and first/last seen timestamps of each created or updated ad."""
    changes = decisions.where("changed")
    return changes.groupBy("source_job_id").agg(
        *aliased_columns(
            latest_event_id="max_by(current_event_id, request_seq)",
            first_seen_at="min(first_seen_at)",
            last_seen_at="max(last_seen_at)",
        )
    )


def build_current_rows(
    pointers: DataFrame, log_parts: Sequence[DataFrame], scope: BatchScope
) -> DataFrame:
    """Build current-state rows by joining pointers and their seen timestamps to logged events."""
    event_refs = pointers.selectExpr(
        "latest_event_id AS event_id", "first_seen_at", "last_seen_at"
    )
    return scope.fetch(log_parts, event_refs, "event_id").selectExpr(
        "source_job_id",
        "event_id AS latest_event_id",
        "source_status",
        "source_updated_at",
        "first_seen_at",
        "last_seen_at",
        "payload AS current_payload",
    )


def join_current_events(current: DataFrame, log: DataFrame) -> DataFrame:
    """Join each current row to its referenced event, dropping rows with a dangling pointer."""
    events = log.selectExpr(
        "source_job_id",
        "event_id AS latest_event_id",
        "source_event_id",
        "feed_page_id",
        "source_updated_at AS event_source_updated_at",
        "ingested_at",
        "payload_hash",
    )
    rows = current.drop("source_updated_at", "current_payload")
    return rows.join(events, ["source_job_id", "latest_event_id"])


def summarise_ads(current: DataFrame, log: DataFrame) -> DataFrame:
    """Return each current row with its source event id, payload hash and the ad's event count."""
    events = log.selectExpr(
        "source_job_id",
        "event_id AS latest_event_id",
        "source_event_id",
        "payload_hash",
    )
    return (
        current.join(events, ["source_job_id", "latest_event_id"], "left")
        .join(log.groupBy("source_job_id").count(), "source_job_id", "left")
        .selectExpr(
            "source_job_id",
            "source_event_id",
            "source_status",
            "source_updated_at",
            "first_seen_at",
            "last_seen_at",
            "payload_hash",
            "coalesce(count, 0) AS event_count",
        )
    )


def _build_candidate_struct(
    event_id: str, updated_at: str, first_seen_at: str, last_seen_at: str
) -> str:
    return f"""struct(
        {event_id} AS event_id, {updated_at} AS updated_at,
        {first_seen_at} AS first_seen_at, {last_seen_at} AS last_seen_at
    )"""
