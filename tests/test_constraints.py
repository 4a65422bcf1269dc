"""Tests for unique key, not-null and referential integrity constraints."""

import pytest

from jobtide.errors import RejectedInputError
from jobtide.operators.constraints import verify_table
from jobtide.plans import quality
from jobtide.sources.store import TableStore
from jobtide.sources.tables import FEED_EVENTS
from tests.support import (
    make_current_ad,
    january_timestamp,
    make_df,
    collect_tuples,
    write_tables,
)


def make_event(event_id, source_event_id):
    return {
        "event_id": event_id,
        "source_event_id": source_event_id,
        "source_job_id": "ad",
        "ingested_at": january_timestamp(1),
        "payload_hash": "hash",
        "payload": "{}",
        "contact_data_removed": True,
    }


def test_duplicate_key_check_counts_each_row_once_and_ignores_null_keys(spark):
    keys = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    checks = verify_table(
        make_df(spark, FEED_EVENTS, [make_event(*key) for key in keys]), FEED_EVENTS
    )
    counts = dict(collect_tuples(checks.select("rule_name", "violation_count")))
    assert counts == {"duplicate_key": 6, "null_required": 3}


def test_strict_load_rejects_invalid_rows_and_leaves_store_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    events = [make_event(1, "a")]
    valid_dir = write_tables(
        tmp_path / "sound", feed_events=events, current_ads=[make_current_ad("ad")]
    )
    invalid_dir = write_tables(
        tmp_path / "foreign", feed_events=events, current_ads=[make_current_ad("other")]
    )
    quality.verify_ingestion_store(spark, valid_dir, store.root, strict=True)
    with pytest.raises(RejectedInputError) as exc_info:
        quality.verify_ingestion_store(spark, invalid_dir, store.root, strict=True)
    assert exc_info.value.counts == {"current_ads.event_not_owned": 1}
    assert collect_tuples(store.read("current_ads").select("source_job_id")) == [
        ("ad",)
    ]
