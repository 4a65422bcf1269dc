"""Tests for schema drift in nested payload fields."""

import json
from datetime import UTC, datetime

from jobtide.operators import audits
from jobtide.sources.tables import FEED_EVENTS
from tests.support import assert_same_rows, make_df, collect_tuples


def test_detects_nested_field_additions_removals_and_type_changes(spark):
    payloads = {
        1: {
            "employer": {"orgnr": "1"},
            "workLocations": [{"city": "A"}],
            "a.b[": {"\\": [[0]]},
        },
        3: {
            "employer": {"orgnr": 1, "x": {}},
            "workLocations": [{"city": [], "y": 1}, {"y": None}],
        },
    }
    events = [
        {
            "ingested_at": datetime(2026, month, 1, tzinfo=UTC),
            "payload": json.dumps(payload),
        }
        for month, payload in payloads.items()
    ]
    march_drift = audits.nested_schema_drift(make_df(spark, FEED_EVENTS, events)).where(
        "drift != 'baseline'"
    )
    assert_same_rows(
        collect_tuples(march_drift.drop("month_start")),
        [
            ("employer.orgnr", 1, 0, "number", "type_changed"),
            ("employer.x", 1, 0, "object", "appeared"),
            ("workLocations[]", 1, 0, "object", "same"),
            ("workLocations[].city", 1, 0, "array", "type_changed"),
            ("workLocations[].y", 1, 1, "number", "appeared"),
            (r"a\.b\[.\\", 0, 0, "", "vanished"),
            (r"a\.b\[.\\[]", 0, 0, "", "vanished"),
            (r"a\.b\[.\\[][]", 0, 0, "", "vanished"),
        ],
    )
