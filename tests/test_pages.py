"""Test feed response validation. The credentials and malformed bodies are synthetic."""

import json

from jobtide.operators import pages
from jobtide.sources.tables import FEED_PAGES
from tests.support import (
    january_timestamp,
    collect_dicts,
    make_df,
    make_feed_page,
    collect_tuples,
)


def test_first_failed_check_determines_outcome(spark):
    cases = [
        ("accepted", {}),
        ("accepted", {"status_code": 206, "request_url": " ?page=2 ", "link": "next"}),
        ("accepted", {"body": '{"items": 1, "items": [{"n": NaN}]}'}),
        (
            "invalid_url",
            {"feed_url": "https://user:secret@jobs.example/", "status_code": 304},
        ),
        ("invalid_url", {"request_url": "//other.example/"}),
        ("invalid_url", {"request_url": "\u00a0"}),
        ("not_modified", {"status_code": 304, "body": "<html>"}),
        ("authentication_error", {"status_code": 401}),
        ("authentication_error", {"status_code": 403}),
        ("request_error", {"status_code": 302}),
        ("request_error", {"status_code": None}),
        ("invalid_json", {"body": None}),
        ("invalid_json", {"body": '{"items": []} trailing'}),
        ("not_object", {"body": "[]"}),
        ("items_not_array", {"body": '{"Items": []}'}),
        ("items_not_array", {"items": None, "link": 42}),
        ("item_not_object", {"items": [{}, "text"]}),
        ("invalid_next_url", {"link": " "}),
        ("invalid_next_url", {"link": False}),
        ("invalid_next_url", {"link": "https://other.example/"}),
    ]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_feed_page(seq, **case) for seq, (_, case) in enumerate(cases)],
    )
    validated = collect_dicts(pages.validate_pages(pages_df))
    assert [row["outcome"] for row in validated] == [outcome for outcome, _ in cases]
    assert "secret" not in str(validated) and "<html>" not in str(validated)


def test_next_link_is_resolved_against_request_url_not_feed_url(spark):
    pages_df = make_df(
        spark, FEED_PAGES, [make_feed_page(1, link="2", request_url="/archive/1")]
    )
    links_df = pages.validate_pages(pages_df).select("next_url")
    assert collect_tuples(links_df) == [("https://jobs.example/archive/2",)]


def test_custom_layout_supports_different_feed_schema(spark):
    layout = pages.FeedLayout(
        items="data.entries",
        event_id="meta.key",
        updated_at="meta.at",
        job_id="job",
        status="state",
        payload="",
        private_keys=["people", "meta"],
    )
    entry = {
        "meta": {"key": "e", "at": "2026-01-03T00:00:00Z"},
        "job": "j",
        "people": ["Kim"],
    }
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [make_feed_page(1, body=json.dumps({"data": {"entries": [entry]}}))],
    )
    deliveries_df = pages.extract_deliveries(pages.split_pages(pages_df, layout))
    mapped_df = deliveries_df.select(
        "source_event_id", "source_job_id", "source_updated_at", "payload"
    )
    assert collect_tuples(mapped_df) == [
        ("e", "j", january_timestamp(3), '{"job":"j"}')
    ]
