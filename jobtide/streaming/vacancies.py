"""Incrementally maintained views of the event log: open vacancies per employer, and search alerts.

Each view keeps its own narrow state table with the current event for each ad. Batches must arrive
in ``event_id`` order.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.history import group_versions_by_ad
from jobtide.operators.joins import BatchScope
from jobtide.operators.running import lead_value
from jobtide.operators.search import SEARCHED_FIELDS, SavedSearches
from jobtide.operators.staging import IS_OPEN, with_ad_fields
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Transaction
from jobtide.streaming.sink import Sink

OPEN_VACANCY_COUNTS = "open_vacancy_counts"
VACANCY_ALERTS = "vacancy_alerts"

_COUNTED_ADS = "counted_ads"
_WATCHED_ADS = "watched_ads"
_HEAD_COLUMNS = ("source_job_id", "event_id", "source_status", "source_updated_at")


def vacancy_count_sink() -> Sink:
    """Maintain ``open_vacancy_counts``: open ad and position counts per employer with open ads."""
    return Sink("vacancy_counts", _update_counts)


def vacancy_alert_sink(searches: SavedSearches) -> Sink:
    """Append to ``vacancy_alerts`` when an open ad matches a saved search for the first time."""
    return Sink("vacancy_alerts", partial(_add_alerts, searches=searches))


class _BatchChanges(NamedTuple):
    """A batch's scope, the previous state of its ads, and its accepted events."""

    scope: BatchScope
    before: DataFrame | None
    accepted: DataFrame


def _compute_batch_changes(
    tables: Transaction, state_table: str, events: DataFrame, scratch: Folder
) -> _BatchChanges:
    """Find the events that the ordering policy accepts, given the table of current events."""
    # Every action rescans the whole micro-batch, so materialize the required columns once.
    incoming_events = materialize(events.select(*_HEAD_COLUMNS), scratch)
    scope = BatchScope(incoming_events.count())
    combined_events = incoming_events
    previous_state = None
    if state_table in tables.table_names:
        previous_state = tables.read(
            state_table, scope.only(incoming_events, "source_job_id")
        )
        # A null event_id sorts the current event before the whole batch, even on a replay.
        current_events = previous_state.select(*_HEAD_COLUMNS).drop("event_id")
        combined_events = incoming_events.unionByName(
            current_events, allowMissingColumns=True
        )
    accepted = (
        group_versions_by_ad(combined_events, incoming_events, scope.row_count)
        .with_running(next_version=lead_value("event_id"))
        .to_frame()
        .where("event_id IS NOT NULL")
        .selectExpr(*_HEAD_COLUMNS, "next_version IS NULL AS is_latest")
    )
    return _BatchChanges(scope, previous_state, materialize(accepted, scratch))


def _update_counts(tables: Transaction, events: DataFrame) -> None:
    """Subtract each changed ad's previous contribution from the counts and add its new one."""
    with scratch_folder(tables.spark, "batch") as scratch:
        scope, previous_state, accepted = _compute_batch_changes(
            tables, _COUNTED_ADS, events, scratch
        )
        latest_events = accepted.where("is_latest")
        ads = _read_ads(events, latest_events, scope, "employer_name", "position_count")
        state_updates = ads.selectExpr(
            *_HEAD_COLUMNS,
            "coalesce(lower(employer_name), 'Unknown') AS employer",
            "coalesce(position_count, 1) AS positions",
        )
        changed_ads = tables.upsert(_COUNTED_ADS, state_updates, ["source_job_id"])
        counts = _compute_count_deltas(changed_ads, sign=1)
        if previous_state is not None:
            replaced_ads = previous_state.join(
                changed_ads, "source_job_id", "left_semi"
            )
            counts = counts.union(_compute_count_deltas(replaced_ads, sign=-1))
            counts = counts.union(tables.read(OPEN_VACANCY_COUNTS))
        totals = counts.groupBy("employer").agg(
            *aliased_columns(
                open_ad_count="sum(open_ad_count)", open_positions="sum(open_positions)"
            )
        )
        tables.replace(OPEN_VACANCY_COUNTS, totals.where("open_ad_count > 0"))


def _compute_count_deltas(ads: DataFrame, sign: int) -> DataFrame:
    return ads.where(IS_OPEN).select(
        "employer",
        *aliased_columns(
            open_ad_count=f"{sign}L", open_positions=f"{sign}L * positions"
        ),
    )


def _add_alerts(
    tables: Transaction, events: DataFrame, searches: SavedSearches
) -> None:
    with scratch_folder(tables.spark, "batch") as scratch:
        scope, previous_state, accepted = _compute_batch_changes(
            tables, _WATCHED_ADS, events, scratch
        )
        ads = _read_ads(events, accepted.where(IS_OPEN), scope, *SEARCHED_FIELDS)
        alerts = (
            searches.matches(
                ads, "event_id", "source_job_id", "ingested_at", scratch=scratch
            )
            .groupBy("question_id", "source_job_id")
            .agg(
                *aliased_columns(
                    event_id="min(event_id)", alerted_at="min_by(ingested_at, event_id)"
                )
            )
        )
        if previous_state is not None:
            existing_alerts = scope.narrow(
                tables.read(VACANCY_ALERTS), accepted, "source_job_id"
            )
            alerts = alerts.join(
                existing_alerts, ["question_id", "source_job_id"], "left_anti"
            )
        state_updates = accepted.where("is_latest").select(*_HEAD_COLUMNS)
        run_concurrently(
            tables.spark,
            lambda: tables.append(VACANCY_ALERTS, alerts),
            lambda: tables.upsert(_WATCHED_ADS, state_updates, ["source_job_id"]),
        )


def _read_ads(
    events: DataFrame, selected_events: DataFrame, scope: BatchScope, *fields: str
) -> DataFrame:
    return with_ad_fields(
        scope.narrow(events, selected_events, "event_id"), *fields, payload="payload"
    )
