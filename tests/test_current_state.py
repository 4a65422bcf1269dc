"""Scenario tests for the event ordering policy used in current-state updates."""

import pytest

from jobtide.operators import current_state
from jobtide.operators.joins import BatchScope
from jobtide.sources.tables import CURRENT_ADS, FEED_EVENTS, STATE_REQUESTS
from tests.model.values import group_by
from tests.support import january_timestamp, collect_dicts, make_df

# One ad per scenario: events as (source day, status, ingestion day), event indexes in request order,
# expected operations, and the expected final row as (event index, first seen day, last seen day).
SCENARIOS = {
    "newer": (
        [(1, "ACTIVE", 5), (2, "ACTIVE", 6)],
        [0, 1],
        "created updated",
        (1, 5, 6),
    ),
    "older": (
        [(3, "ACTIVE", 5), (2, "ACTIVE", 6)],
        [0, 1],
        "created stale_event_ignored",
        (0, 5, 5),
    ),
    "tie": (
        [(2, "ACTIVE", 5), (2, "ACTIVE", 6)],
        [1, 0],
        "created ordering_unresolved",
        (1, 6, 6),
    ),
    "untimed first": (
        [(None, "A", 5), (2, "A", 6)],
        [0, 1],
        "created ordering_unresolved",
        (0, 5, 5),
    ),
    "untimed later": (
        [(1, "A", 5), (None, "A", 6)],
        [0, 1],
        "created ordering_unresolved",
        (0, 5, 5),
    ),
    "deactivated": (
        [(1, "ACTIVE", 5), (2, "INACTIVE", 6)],
        [0, 1],
        "created updated",
        (1, 5, 6),
    ),
    "repeated": ([(None, "ACTIVE", 5)], [0, 0], "created unchanged", (0, 5, 5)),
    "ingested backwards": (
        [(1, "A", 9), (2, "A", 4)],
        [0, 1],
        "created updated",
        (1, 9, 9),
    ),
    "superseded": (
        [(1, "A", 5), (2, "A", 8), (3, "A", 6)],
        [0, 1, 2, 1, 2],
        "created updated updated stale_event_ignored unchanged",
        (2, 5, 8),
    ),
    "blank status": (
        [(2, "\t ", 5), (1, " A ", 6)],
        [0, 1],
        "unusable_status created",
        (1, 6, 6),
    ),
    "no status": ([(1, None, 5)], [0], "unusable_status", None),
    "missing or foreign": ([], [0, -10], "event_not_found event_not_found", None),
}
FIRST_ID_BY_SCENARIO = {name: 10 * index for index, name in enumerate(SCENARIOS)}


@pytest.fixture(scope="module")
def decided(spark):
    events = [
        {
            "event_id": FIRST_ID_BY_SCENARIO[name] + event_index,
            "source_job_id": name,
            "source_status": status,
            "source_updated_at": january_timestamp(updated_day),
            "ingested_at": january_timestamp(ingested_day),
            "payload": f'{{ "version": {event_index} }}',
        }
        for name, scenario in SCENARIOS.items()
        for event_index, (updated_day, status, ingested_day) in enumerate(scenario[0])
    ]
    requests = [
        {
            "request_seq": first_id + seq,
            "source_job_id": name,
            "candidate_event_id": first_id + event_index,
        }
        for name, first_id in FIRST_ID_BY_SCENARIO.items()
        for seq, event_index in enumerate(SCENARIOS[name][1])
    ]
    events_df = make_df(spark, FEED_EVENTS, events)
    requests_df = make_df(spark, STATE_REQUESTS, requests[::-1])
    scope = BatchScope(len(requests))
    stored_df = current_state.incumbents(
        make_df(spark, CURRENT_ADS, []), events_df, scope
    )
    decisions_df = current_state.resolve_requests(
        requests_df, events_df, stored_df, scope
    )
    current_df = current_state.build_current_rows(
        current_state.get_changed_pointers(decisions_df), [events_df], scope
    )
    return [
        group_by(collect_dicts(df), "source_job_id")
        for df in (decisions_df.orderBy("request_seq"), current_df)
    ]


@pytest.mark.parametrize("name", SCENARIOS)
def test_applies_ordering_policy(decided, name):
    events, _, expected_operations, expected_state = SCENARIOS[name]
    decisions, rows = decided
    assert [
        decision["operation"] for decision in decisions[name]
    ] == expected_operations.split()
    if expected_state is None:
        assert rows[name] == []
        return
    event_index, first_seen, last_seen = expected_state
    assert rows[name] == [
        {
            "source_job_id": name,
            "latest_event_id": FIRST_ID_BY_SCENARIO[name] + event_index,
            "source_status": events[event_index][1],
            "source_updated_at": january_timestamp(events[event_index][0]),
            "first_seen_at": january_timestamp(first_seen),
            "last_seen_at": january_timestamp(last_seen),
            "current_payload": f'{{ "version": {event_index} }}',
        }
    ]
