"""Derive the version history of each advertisement from the event log.

An ad's *versions* are the events that the ordering policy accepts when the log is read in
``event_id`` order: its first event with a usable status, then each usable event that is strictly
newer at the source than the last accepted one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.functions.text import has_content
from jobtide.functions.times import micros_between, utc_date
from jobtide.operators.current_state import build_current_rows
from jobtide.operators.joins import BatchScope
from jobtide.operators.running import (
    OrderedGroups,
    last_value,
    first_before,
    lead_value,
    max_before,
    lag_value,
    row_position,
)
from jobtide.operators.staging import IS_OPEN, with_ad_fields
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

HAS_USABLE_STATUS = has_content("source_status")

_EVENT_METADATA_COLUMNS = (
    "source_job_id",
    "event_id",
    "source_status",
    "source_updated_at",
    "ingested_at",
)


def group_versions_by_ad(
    events: DataFrame,
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> OrderedGroups:
    """Return the accepted events, grouped by ad for further window functions."""
    is_newer = "_first.source_updated_at IS NOT NULL AND source_updated_at > _latest"
    return (
        OrderedGroups.of(
            events, ["source_job_id"], ["event_id"], sample_from, row_count
        )
        .where(HAS_USABLE_STATUS)
        .with_running(
            _first=first_before("struct(source_updated_at)"),
            _latest=max_before("source_updated_at"),
        )
        .where(f"_first IS NULL OR ({is_newer})")
    )


def event_history(log: DataFrame) -> DataFrame:
    """Number each ad's events in order, and flag content changes and late arrivals."""
    return (
        OrderedGroups.of(log.drop("payload"), ["source_job_id"], ["event_id"])
        .with_running(
            history_position=row_position(),
            previous_hash=lag_value("payload_hash"),
            latest_time=max_before("source_updated_at"),
        )
        .to_frame()
        .selectExpr(
            "event_id",
            "source_job_id",
            "history_position",
            "source_event_id",
            "source_status",
            "source_updated_at",
            "ingested_at",
            "payload_hash != previous_hash AS content_changed",
            "coalesce(source_updated_at < latest_time, false) AS arrived_late",
        )
    )


def count_versions_per_ad(log: DataFrame, current: DataFrame) -> DataFrame:
    """Count the logged events and current rows for each ad in the log."""
    events = log.selectExpr("source_job_id", "true AS is_event")
    current_rows = current.selectExpr("source_job_id", "false AS is_event")
    return (
        events.union(current_rows)
        .groupBy("source_job_id")
        .agg(
            *aliased_columns(
                event_count="count_if(is_event)", current_count="count_if(NOT is_event)"
            )
        )
        .where("event_count > 0")
    )


def with_payloads(events: DataFrame, log_parts: Sequence[DataFrame]) -> DataFrame:
    """Join the ``payload`` column onto a materialized table of events.

    Log parts bucketed by ``event_id`` are not shuffled. Other parts are prefiltered to the
    required payloads if the event ids can be broadcast.
    """
    scope = BatchScope(events.count())
    payloads = [part.select("event_id", "payload") for part in log_parts]
    if not scope.is_small(events):
        return scope.fetch(payloads, events, "event_id")
    matched_payloads = scope.narrow(
        reduce(DataFrame.union, payloads), events, "event_id"
    )
    return events.join(matched_payloads, "event_id")


def replay_pointers(
    log: DataFrame, scratch: Folder | None = None
) -> tuple[DataFrame, BatchScope]:
    """Replay the log to get each ad's current event id and first/last seen timestamps.

    Also returns a scope with an upper bound on the result's row count.
    """
    scope = BatchScope(log.count(), scratch)
    pointers = _replay_without_payloads(log, scope.row_count).drop(
        "source_status", "source_updated_at"
    )
    pointers = scope.reusable(pointers.drop("source_job_id"))
    return pointers, scope.within(pointers)


def replay_current(log: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Rebuild the current table from the log alone.

    Current events are selected without reading payloads. Payloads are not shuffled if the selected
    ids can be broadcast, or if the log is bucketed by ``event_id``.
    """
    pointers, scope = replay_pointers(log, scratch)
    return build_current_rows(pointers, [log], scope)


def _replay_without_payloads(log: DataFrame, row_count: int | None = None) -> DataFrame:
    """Rebuild the current table without its payloads."""
    return (
        group_versions_by_ad(log.select(*_EVENT_METADATA_COLUMNS), row_count=row_count)
        .to_frame()
        .groupBy("source_job_id")
        .agg(
            *aliased_columns(
                latest_event_id="max(event_id)",
                source_status="max_by(source_status, event_id)",
                source_updated_at="max(source_updated_at)",
                first_seen_at="min_by(ingested_at, event_id)",
                last_seen_at="max(ingested_at)",
            )
        )
    )


def reconcile_current(current: DataFrame, log: DataFrame) -> DataFrame:
    """Return ads whose stored row differs from a replay of the log. Payloads are not compared."""
    fields = "struct(source_status, source_updated_at, first_seen_at, last_seen_at)"

    def select_for_comparison(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            "source_job_id",
            f"latest_event_id AS {name}_event_id",
            f"{fields} AS {name}",
        )

    findings = {
        "missing_row": "stored IS NULL",
        "extra_row": "replayed IS NULL",
        "different_event": "stored_event_id != replayed_event_id",
        "different_fields": "stored != replayed",
    }
    return (
        select_for_comparison(current, "stored")
        .join(
            select_for_comparison(_replay_without_payloads(log), "replayed"),
            "source_job_id",
            "full",
        )
        .selectExpr(
            "source_job_id",
            f"{first_match(findings)} AS finding",
            "stored_event_id",
            "replayed_event_id",
        )
        .where("finding IS NOT NULL")
    )


def version_intervals(log: DataFrame) -> DataFrame:
    """Return each version with its half-open validity interval in source time (SCD Type 2)."""
    return (
        group_versions_by_ad(log.select(*_EVENT_METADATA_COLUMNS))
        .with_running(
            version_no=row_position(), valid_to=lead_value("source_updated_at")
        )
        .to_frame()
        .selectExpr(
            "source_job_id",
            "version_no",
            "event_id",
            "source_status",
            "source_updated_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def open_vacancies_by_day(log: DataFrame) -> DataFrame:
    """Count openings, closings and end-of-day open ads per UTC day, including days with no events.

    The unpartitioned window only processes one row per day.
    """
    daily_counts = (
        group_versions_by_ad(log.select(*_EVENT_METADATA_COLUMNS))
        .with_running(was_open=lag_value(IS_OPEN))
        .to_frame()
        .where("source_updated_at IS NOT NULL")
        .groupBy(*aliased_columns(day=utc_date("source_updated_at")))
        .agg(
            *aliased_columns(
                opened=f"count_if({IS_OPEN} AND was_open IS NOT TRUE)",
                closed=f"count_if(NOT {IS_OPEN} AND was_open)",
            )
        )
    )
    return (
        daily_counts.selectExpr(
            "*",
            "sum(opened - closed) OVER (ORDER BY day) AS open_count",
            "coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day) AS quiet_until",
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, day))) AS days_later"
        )
        .selectExpr(
            "date_add(day, days_later) AS calendar_date",
            "IF(days_later = 0, opened, 0) AS opened_count",
            "IF(days_later = 0, closed, 0) AS closed_count",
            "open_count",
        )
    )


def closed_ad_history(log: DataFrame, log_parts: Sequence[DataFrame] = ()) -> DataFrame:
    """Return the open duration and last known details of ads that were open and are now inactive.

    Closed ads often lose their title and employer, so the last non-null values are used. Payloads
    are read from ``log_parts``, if provided.
    """
    closed_versions = materialize(
        group_versions_by_ad(log.select(*_EVENT_METADATA_COLUMNS))
        .with_running(
            was_open=lag_value(IS_OPEN),
            valid_to=lead_value("source_updated_at"),
            final_status=last_value("source_status"),
        )
        .to_frame()
        .where("final_status = 'INACTIVE'")
    )

    def last_non_null(field: str) -> str:
        return f"max_by({field}, event_id) FILTER (WHERE {field} IS NOT NULL)"

    def is_masked(field: str) -> str:
        return f"count({field}) > 0 AND bool_or(valid_to IS NULL AND {field} IS NULL)"

    open_filter = "FILTER (WHERE active_status)"
    open_micros = micros_between("source_updated_at", "valid_to")
    return (
        with_payloads(closed_versions, log_parts or [log])
        .transform(with_ad_fields, "title", "employer_name", payload="payload")
        .groupBy("source_job_id")
        .agg(
            *aliased_columns(
                opened_at=f"min(source_updated_at) {open_filter}",
                closed_at=f"max(valid_to) {open_filter}",
                open_seconds=f"sum({open_micros}) {open_filter} / 1e6",
                open_spells="count_if(active_status AND was_open IS NOT TRUE)",
                last_title=last_non_null("title"),
                last_employer_name=last_non_null("employer_name"),
                masked=f"({is_masked('title')}) OR ({is_masked('employer_name')})",
            )
        )
        .where("open_spells > 0")
    )
