"""Test that incremental event log checks match a full check and parse only new files."""

import json

import pytest

from jobtide.operators import constraints
from jobtide.plans import log_checks
from jobtide.sources.store import TableStore
from jobtide.sources.tables import FEED_EVENTS
from tests.support import january_timestamp, make_df, collect_tuples, write_tables


def make_logged_event(event_id, **overrides):
    return {
        "event_id": event_id,
        "source_event_id": f"e{event_id}",
        "source_job_id": "ad",
        "ingested_at": january_timestamp(1),
        "payload": "{}",
        "payload_hash": "0",
        "contact_data_removed": True,
    } | overrides


@pytest.fixture
def parsed(monkeypatch):
    """Record the IDs of the events whose payloads each check parses."""
    parsed_ids = []
    original_count_faults = constraints.count_event_faults

    def spy_count_faults(events, key):
        if key:
            parsed_ids.append(
                sorted(row[0] for row in collect_tuples(events.select("event_id")))
            )
        return original_count_faults(events, key)

    monkeypatch.setattr(constraints, "count_event_faults", spy_count_faults)
    return parsed_ids


def test_parses_only_new_files_and_does_not_double_count_after_compaction(
    spark, tmp_path, parsed
):
    # The invalid payloads are synthetic test data.
    initial_events = [
        make_logged_event(1),
        make_logged_event(2, payload="[]"),
        make_logged_event(3, payload_hash=" "),
    ]
    new_events = [
        make_logged_event(4, payload=json.dumps({"contactList": []})),
        make_logged_event(5, source_event_id="e1"),
    ]
    data_dir = write_tables(tmp_path / "given data 100%", feed_events=initial_events)
    store = TableStore(spark, str(tmp_path / "the store"))

    def count_violations():
        checks = log_checks.check_log_incrementally(spark, data_dir, store.root)
        return {
            rule: count
            for _, rule, _, count, passed in collect_tuples(checks)
            if not passed
        }

    initial_violations = {"payload_not_object": 1, "blank_payload_hash": 1}
    assert count_violations() == initial_violations
    with store.transaction() as txn:
        txn.append(FEED_EVENTS.name, make_df(spark, FEED_EVENTS, new_events))
        txn.append(FEED_EVENTS.name, make_df(spark, FEED_EVENTS, []))
    all_violations = initial_violations | {
        "contact_list_present": 1,
        "duplicate_key": 2,
    }
    assert count_violations() == count_violations() == all_violations
    with store.transaction() as txn:
        txn.compact(FEED_EVENTS.name)
    assert count_violations() == all_violations
    assert parsed == [[1, 2, 3], [4, 5], [], [1, 2, 3, 4, 5]]


def test_incremental_counts_match_full_check(spark, data_dir):
    full_df = constraints.verify_log(FEED_EVENTS.read(spark, data_dir))
    incremental_df = log_checks.check_log_incrementally(spark, data_dir)
    assert sorted(collect_tuples(incremental_df)) == sorted(collect_tuples(full_df))


def test_count_by_file_is_empty_when_log_has_no_files(spark):
    with TableStore(spark).starting_from(None, FEED_EVENTS).transaction() as txn:
        assert collect_tuples(log_checks.count_by_file(txn)) == []
