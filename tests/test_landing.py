"""Test that late, redelivered or expired files cause no data loss, duplicates or rereads of other files."""

import json
import os

import pyarrow.parquet as pq
import pytest

from jobtide.plans import batches, incremental, ingestion, refresh
from jobtide.plans.backlog import PROCESSED_FILES, Backlog
from jobtide.plans.quality import INGESTION_TABLES
from jobtide.sources.store import TableStore
from jobtide.sources.tables import DELIVERIES, FEED_PAGES
from jobtide.streaming import backfill
from jobtide.streaming.sink import Sink
from tests.model import ingestion as model
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_feed_item,
    make_feed_page,
    to_arrow,
    collect_tuples,
    write_tables,
)


def land(directory, name, rows, table=FEED_PAGES):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table, rows), directory / name)
    return directory / name


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and modification time."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def make_response(seq):
    return make_feed_page(
        seq,
        [make_feed_item(f"e{seq}", updated=seq), make_feed_item(" ")],
        link=f"?p={seq}",
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store")).starting_from(
        None, *INGESTION_TABLES
    )


@pytest.mark.parametrize(
    ("first_job", "later_job", "table"),
    [
        (ingestion.ingest_feed_pages, refresh.scheduled_refresh, FEED_PAGES),
        (ingestion.ingest_feed_pages, backfill.stream_feed_pages, FEED_PAGES),
        (ingestion.ingest_deliveries, backfill.stream_ingest_deliveries, DELIVERIES),
        (backfill.stream_append_events, backfill.stream_append_events, DELIVERIES),
    ],
)
def test_ingests_late_row_and_skips_duplicate_after_file_expiry(
    spark, tmp_path, store, first_job, later_job, table
):
    def make_rows(*seqs):
        return [
            make_response(n) if table is FEED_PAGES else make_delivery(n, f"e{n}")
            for n in seqs
        ]

    data_dir = write_tables(tmp_path / "data")
    landing_dir = tmp_path / "data" / table.file_name
    landing_dir.unlink()
    expired_file = land(landing_dir, "old", make_rows(2), table)
    retained_file = land(landing_dir, "kept", make_rows(4, 6), table)
    first_job(spark, data_dir, store.root)
    expired_file.unlink()
    corrupt_file(retained_file)
    os.utime(land(landing_dir, "late [1], {b}%", make_rows(3, 2), table), (1, 1))
    later_job(spark, data_dir, store.root)

    is_append_job = later_job is backfill.stream_append_events
    journal = store.read(batches.APPEND_JOURNAL if is_append_job else batches.JOURNAL)
    accepted_df = journal.where("reject_reason IS NULL").select(
        "arrival_seq", "outcome"
    )
    assert sorted(collect_tuples(accepted_df)) == [
        (seq, "inserted") for seq in (2, 3, 4, 6)
    ]
    assert (
        store.read("feed_events").count() == 4
        and store.read(PROCESSED_FILES).count() == 2
    )
    if later_job is refresh.scheduled_refresh:
        counts = store.read(refresh.PIPELINE_RUNS).select(
            "records_received", "records_failed"
        )
        assert collect_tuples(counts) == [(2, 1)]


def test_runs_are_recorded_and_failed_run_marks_no_files_processed(
    store, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    failed_page = make_feed_page(7, status_code=500, feed_name="other")
    pages_per_run = [
        [make_response(2), make_response(5), failed_page],
        [make_response(3), make_response(5), failed_page],
        [],
    ]
    land(landing_dir, "monday/first", pages_per_run[0])
    incremental.landing_run(store, str(landing_dir))
    land(landing_dir, "tuesday/second", pages_per_run[1])
    land(landing_dir, "tuesday/_unfinished", [make_response(9)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Backlog, "mark_taken", lambda *args: 1 / 0)
        incremental.landing_run(store, str(landing_dir))
    incremental.landing_run(store, str(landing_dir))
    cursors = collect_tuples(store.read("feed_progress"))
    assert collect_tuples(incremental.landing_run(store, str(landing_dir))) == []

    empty_tables = {table.name: [] for table in INGESTION_TABLES}
    expected = model.simulate_landing_runs(
        empty_tables, [to_arrow(FEED_PAGES, rows).to_pylist() for rows in pages_per_run]
    )
    assert_same_rows(
        collect_tuples(store.read(incremental.LANDING_RUN_FEEDS)), expected
    )
    runs = store.read(incremental.LANDING_RUNS).select(
        "run_number", "files_taken", "pages_failed"
    )
    assert sorted(collect_tuples(runs)) == [(1, 1, 1), (2, 1, 0), (3, 0, 0)]
    assert collect_tuples(store.read("feed_progress")) == cursors and cursors[0][
        1
    ].endswith("?p=5")
    assert store.read(batches.QUARANTINE).count() == 4


def test_reads_json_lines_partitioned_by_feed_name(store, tmp_path):
    partition_dir = tmp_path / "landing" / "feed_name=north"
    partition_dir.mkdir(parents=True)
    page_without_feed = {
        name: value for name, value in make_response(1).items() if name != "feed_name"
    }
    (partition_dir / "pages.json").write_text(
        json.dumps(page_without_feed, default=lambda ts: ts.isoformat())
    )
    feeds = incremental.landing_run(
        store, str(partition_dir.parent), file_format="json"
    )
    assert collect_tuples(feeds.select("feed_name", "records_inserted")) == [
        ("north", 1)
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_rows_are_processed_exactly_once_when_files_land_between_interrupted_runs(
    store, tmp_path, streamed
):
    landing_dir = tmp_path / DELIVERIES.file_name
    processed_seqs = []

    def land_deliveries(name, seqs):
        return land(
            landing_dir, name, [make_delivery(n, f"e{n}") for n in seqs], DELIVERIES
        )

    def record_batch(txn, batch_df):
        processed_seqs.extend(
            seq for (seq,) in collect_tuples(batch_df.select("arrival_seq"))
        )

    def get_backlog():
        return Backlog.of_table(store.snapshot(), DELIVERIES, str(tmp_path), "notes")

    def process_first_batch(num_batches):
        backlog = get_backlog()
        batch_filter, end_seq = backlog.batches(num_batches)[0]
        with store.transaction() as txn:
            record_batch(txn, backlog.read().where(batch_filter))
            backlog.mark_taken(txn, end_seq)

    expired_file = land_deliveries("finished", [50])
    process_first_batch(1)
    land_deliveries("long", range(100, 120))
    process_first_batch(2)
    expired_file.unlink()
    land_deliveries("late", range(-20, 20))
    process_first_batch(4)
    land_deliveries("later", [-30, 60, 130])
    assert 11 < len(processed_seqs) < 30
    if streamed:
        backfill.backfill(
            DELIVERIES, str(tmp_path), store, Sink("notes", record_batch), 2
        )
    else:
        process_first_batch(1)
    assert sorted(processed_seqs) == [
        -30,
        *range(-20, 20),
        50,
        60,
        *range(100, 120),
        130,
    ]
    assert not get_backlog()


def test_backlog_resumes_from_processed_files_without_offset_column(store, tmp_path):
    first_file = land(tmp_path / "landing", "first", [make_response(1)])
    with store.transaction() as txn:
        Backlog(txn, FEED_PAGES, str(first_file.parent), batches.PAGES).mark_taken(txn)
        txn.replace(PROCESSED_FILES, txn.read(PROCESSED_FILES).drop("taken_up_to"))
    land(first_file.parent, "second", [make_response(2)])
    with store.transaction() as txn:
        backlog = Backlog(txn, FEED_PAGES, str(first_file.parent), batches.PAGES)
        backlog.mark_taken(txn)
    assert collect_tuples(backlog.read().select("page_seq")) == [(2,)]
    assert store.read(PROCESSED_FILES).where("batch_no IS NOT NULL").count() == 2
