"""Tests for what ingestion persists and what it must exclude, such as contact data."""

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobtide.errors import JobtideError, RejectedInputError
from jobtide.plans import batches, history, incremental, ingestion, quality, refresh
from jobtide.plans.log_checks import CHECKED_FILES
from jobtide.sources.store import TableStore
from jobtide.sources.tables import DELIVERIES, FEED_EVENTS, FEED_PROGRESS
from tests.model.ingestion import replay_deliveries
from tests.support import (
    FAKE_EMAIL,
    assert_same_rows,
    make_current_ad,
    january_timestamp,
    make_delivery,
    collect_dicts,
    make_df,
    make_feed_item,
    job_name,
    make_feed_page,
    read_tables,
    stored_rows,
    collect_tuples,
    write_tables,
)

PAGES = [
    make_feed_page(
        1,
        [make_feed_item("e1"), make_feed_item(" "), make_feed_item("e2", updated=2)],
        link="?page=2",
        etag="one",
    ),
    make_feed_page(2, [make_feed_item("e3", updated=3)], link="https://other.example/"),
    make_feed_page(3, status_code=500, body=FAKE_EMAIL),
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def dump_parquet_contents(store):
    return str(
        [
            pq.read_table(file).to_pylist()
            for file in Path(store.root).rglob("*.parquet")
        ]
    )


@pytest.mark.parametrize("job", [ingestion.append_source_events], ids=job_name)
def test_append_matches_model_and_assigns_increasing_event_ids(job, data_dir, result):
    tables = read_tables(data_dir)
    event_ids = {
        event["source_event_id"]: event["event_id"] for event in tables["feed_events"]
    }
    max_event_id = max(event_ids.values(), default=0)
    for row, expected in zip(
        sorted(collect_tuples(result)), replay_deliveries(tables)[1], strict=True
    ):
        _, source_event_id, outcome, event_id, *stored_values = row
        if outcome == "inserted":
            assert event_id > max_event_id
            event_ids[source_event_id] = max_event_id = event_id
        expected_event = expected["kept"] or {}
        assert outcome == expected["outcome"]
        assert event_id == (event_ids[source_event_id] if expected_event else None)
        assert stored_values == [
            expected_event.get("source_job_id"),
            expected_event.get("payload_hash"),
        ]


def test_append_is_idempotent_and_keeps_first_write(spark, store, tmp_path):
    rows = [
        make_delivery(1, "e", payload="[]"),
        make_delivery(2, "e"),
        make_delivery(3, "e", job_id="other"),
    ]
    data_dir = write_tables(tmp_path / "data", deliveries=rows)
    for expected in ("not_object inserted duplicate", "not_object duplicate duplicate"):
        outcomes = ingestion.append_source_events(spark, data_dir, store.root)
        assert [row[2] for row in sorted(collect_tuples(outcomes))] == expected.split()
    [event] = collect_dicts(store.read("feed_events"))
    assert list(event) == list(FEED_EVENTS.columns)
    assert (
        event["payload"] == '{"title":"Title of e"}' and event["contact_data_removed"]
    )
    assert (event["source_job_id"], event["ingested_at"]) == (
        "ad",
        rows[1]["received_at"],
    )
    assert "current_ads" not in store.snapshot().table_names


def test_dangling_references_do_not_match_new_events_or_exhaust_ids(spark, tmp_path):
    dangling_ids = {"near": 1, "far": 2**63 - 1}
    data_dir = write_tables(
        tmp_path,
        current_ads=[
            make_current_ad(job_id) | {"latest_event_id": event_id}
            for job_id, event_id in dangling_ids.items()
        ],
        deliveries=[make_delivery(1, "a", "near"), make_delivery(2, "b", "far")],
    )
    summary = ingestion.ingest_deliveries(spark, data_dir).select(
        "source_event_id", "event_count"
    )
    assert collect_tuples(summary) == [(None, 1), (None, 1)]


def test_page_ingestion_is_idempotent_and_removes_contact_data(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_pages=PAGES)
    first, second = (
        collect_tuples(ingestion.ingest_feed_pages(spark, data_dir, store.root))
        for _ in "12"
    )
    assert first == second and [(row[1], row[-1]) for row in first] == [("e2", 2)]
    [cursor] = collect_dicts(store.read("feed_progress"))
    assert cursor["next_url"].endswith("?page=2") and cursor["etag"] == "one"
    assert cursor["updated_at"] is not None
    assert_same_rows(
        collect_tuples(store.read(batches.QUARANTINE)),
        [
            ("item", 1, 1, " ", "ad", "blank_event_id"),
            ("page", 2, 0, None, None, "invalid_next_url"),
            ("page", 3, 0, None, None, "request_error"),
        ],
    )
    assert FAKE_EMAIL not in dump_parquet_contents(store)


@pytest.mark.parametrize(
    ("strict_job", "reasons"),
    [
        (
            ingestion.ingest_feed_pages,
            ["blank_event_id", "invalid_next_url", "request_error"],
        ),
        (ingestion.ingest_deliveries, ["blank_job_id", "unusable_status"]),
        (ingestion.append_source_events, ["blank_job_id"]),
        (ingestion.merge_current_ads, ["event_not_found"]),
    ],
)
def test_strict_mode_fails_before_any_write(
    spark, store, tmp_path, strict_job, reasons
):
    data_dir = write_tables(
        tmp_path / "data",
        feed_pages=PAGES,
        deliveries=[
            make_delivery(1, "a"),
            make_delivery(2, "b", ""),
            make_delivery(3, "c", source_status=None),
        ],
        state_requests=[
            {"request_seq": 1, "source_job_id": "ad", "candidate_event_id": 9}
        ],
    )
    with pytest.raises(RejectedInputError) as exc_info:
        strict_job(spark, data_dir, store.root, strict=True)
    assert exc_info.value.counts == dict.fromkeys(reasons, 1)
    assert dump_parquet_contents(store) == "[]"


@pytest.mark.parametrize(
    "ingest", [ingestion.ingest_deliveries, ingestion.merge_current_ads]
)
def test_null_sequence_number_raises_instead_of_dropping_row(spark, tmp_path, ingest):
    data_dir = write_tables(
        tmp_path,
        deliveries=[make_delivery(1, "e", arrival_seq=None), make_delivery(2, "e")],
        state_requests=[{"source_job_id": "ad", "candidate_event_id": 1}],
    )
    with pytest.raises(RejectedInputError, match="null_required: 1"):
        ingest(spark, data_dir)


def test_uncommitted_batch_is_not_visible_and_retry_skips_committed_batches(
    spark, store
):
    store.starting_from(None, *quality.INGESTION_TABLES)
    backlog = make_df(
        spark, DELIVERIES, [make_delivery(n, f"e{n}", updated=n) for n in (1, 2)]
    )
    should_fail = iter([False, True])

    def fail_on_second_batch():
        if next(should_fail):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        ingestion.ingest_in_batches(
            store, backlog, 2, after_events=fail_on_second_batch
        )
    assert "Title of e2" in dump_parquet_contents(store)
    assert [
        (row[1], row[-1]) for row in collect_tuples(ingestion.summarise_store(store))
    ] == [("e1", 1)]

    ingestion.ingest_in_batches(TableStore(spark, store.root), backlog, 2)
    journal = store.read(batches.JOURNAL).select("arrival_seq", "outcome", "operation")
    assert sorted(collect_tuples(journal)) == [
        (1, "inserted", "created"),
        (2, "inserted", "updated"),
    ]


def test_store_cursors_upserts_and_rejects_blank_feed_name(spark, store):
    def set_cursors(**next_urls):
        rows = [
            {"feed_name": k, "next_url": v, "updated_at": january_timestamp(1)}
            for k, v in next_urls.items()
        ]
        with store.starting_from(None, FEED_PROGRESS).transaction() as txn:
            batches.store_cursors(txn, make_df(spark, FEED_PROGRESS, rows))

    set_cursors(north="1", south="1")
    set_cursors(south="2")
    with pytest.raises(RejectedInputError, match="blank_feed_name"):
        set_cursors(**{"  ": "3"})
    cursors = store.read("feed_progress").select("feed_name", "next_url")
    assert dict(collect_tuples(cursors)) == {"north": "1", "south": "2"}


def test_killed_refresh_records_partial_progress(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "write_warehouse", lambda *args: sys.exit())
    with pytest.raises(SystemExit):
        refresh.scheduled_refresh(
            spark, write_tables(tmp_path, feed_pages=PAGES), store.root
        )
    [run] = collect_dicts(store.read(refresh.PIPELINE_RUNS))
    assert (run["run_status"], run["completed_at"], run["records_inserted"]) == (
        "running",
        None,
        2,
    )


def test_failed_refresh_records_redacted_error_and_retry_is_idempotent(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", feed_pages=PAGES)

    def failing_write(*args):
        raise ValueError(f"cannot parse {FAKE_EMAIL}")

    with monkeypatch.context() as patch, pytest.raises(ValueError):
        patch.setattr(refresh, "write_warehouse", failing_write)
        refresh.scheduled_refresh(spark, data_dir, store.root)
    assert quality.STORE_CHECKS not in store.snapshot().table_names

    baseline_store = TableStore(spark, str(tmp_path / "steady"))
    counts = [
        collect_tuples(refresh.scheduled_refresh(spark, data_dir, s.root))
        for s in (store, baseline_store)
    ]
    assert counts[0] == counts[1]
    # Run IDs and file names are random, so exclude these tables from the comparison.
    excluded_tables = [refresh.PIPELINE_RUNS, CHECKED_FILES]
    assert stored_rows(store, excluded_tables) == stored_rows(
        baseline_store, excluded_tables
    )
    assert collect_tuples(store.read(CHECKED_FILES).selectExpr("sum(row_count)")) == [
        (2,)
    ]
    failed_run, retry_run = collect_dicts(
        store.read(refresh.PIPELINE_RUNS).orderBy("started_at")
    )
    assert failed_run["error_message"] == "The warehouse stage failed: ValueError"
    assert (failed_run["run_status"], failed_run["records_inserted"]) == ("failed", 2)
    assert (retry_run["run_status"], retry_run["records_inserted"]) == ("succeeded", 2)
    row_counts = {
        name: store.read(name).count()
        for name in ("feed_events", "quarantine", "job_ads")
    }
    assert row_counts == {"feed_events": 2, "quarantine": 3, "job_ads": 1}
    assert FAKE_EMAIL not in dump_parquet_contents(store)

    [next_run] = collect_dicts(refresh.scheduled_refresh(spark, data_dir, store.root))
    assert (
        next_run["records_received"] == 0 and store.read(batches.JOURNAL).count() == 3
    )


def test_rerun_reprocesses_only_failed_pages_after_last_success(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_pages=PAGES)
    runs, states = [], []
    for _ in range(2):
        runs += collect_tuples(
            incremental.ingest_new_pages(spark, data_dir, store.root)
        )
        states.append(stored_rows(store, [incremental.FEED_RUNS]))
    assert [run[:9] for run in runs] == [
        ("main", 0, 3, 2, 1, 2, 0, 1, 1),
        ("main", 1, 2, 2, *[0] * 5),
    ]
    assert states[0] == states[1] and store.read(incremental.FEED_RUNS).count() == 2
    assert FAKE_EMAIL not in dump_parquet_contents(store)


def test_verification_does_not_overwrite_existing_event_log(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", deliveries=[make_delivery(1, "e")])
    ingestion.append_source_events(spark, data_dir, store.root)
    with pytest.raises(JobtideError, match="in use"):
        quality.verify_ingestion_store(spark, data_dir, store.root)
    assert store.read("feed_events").count() == 1


def test_event_history_filters_by_job_ids(spark, data_dirs):
    all_rows = collect_tuples(history.event_history(spark, data_dirs["awkward"]))
    filtered_df = history.event_history(
        spark, data_dirs["awkward"], job_ids=["busy", "😀", "absent"]
    )
    assert_same_rows(
        collect_tuples(filtered_df),
        [row for row in all_rows if row[1] in ("busy", "😀")],
    )
    assert 0 < filtered_df.count() < len(all_rows)
