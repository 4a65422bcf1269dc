"""Each micro-batch is committed exactly once, regardless of where a stream fails."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobtide.errors import RejectedInputError
from jobtide.plans import batches
from jobtide.sources.store import TableStore, Transaction
from jobtide.sources.tables import FEED_EVENTS, STATE_REQUESTS
from jobtide.streaming import backfill
from jobtide.streaming.sink import Sink
from tests.support import (
    FAKE_EMAIL,
    january_timestamp,
    make_delivery,
    collect_dicts,
    make_df,
    make_feed_item,
    job_name,
    make_feed_page,
    stored_rows,
    collect_tuples,
    write_tables,
)

STREAM_JOBS = [
    backfill.stream_feed_pages,
    backfill.stream_ingest_deliveries,
    backfill.stream_append_events,
    backfill.stream_state_changes,
    backfill.stream_open_vacancy_counts,
    backfill.stream_vacancy_alerts,
]

# Built from (source update day, employer) pairs. The stale event and the event with a null
# timestamp must be superseded regardless of arrival order.
EVENTS = [
    {
        "event_id": event_id,
        "source_event_id": f"logged-{event_id}",
        "source_job_id": "ad",
        "source_status": "ACTIVE",
        "source_updated_at": january_timestamp(updated),
        "ingested_at": january_timestamp(9),
        "payload": json.dumps({"employer": {"name": employer}}),
    }
    for event_id, (updated, employer) in enumerate(
        [(5, "A"), (1, "B"), (None, "B"), (6, "C")]
    )
]
INPUTS = {
    "feed_events": EVENTS,
    "search_questions": [
        {"question_id": ord(name), "employer": name} for name in "ABC"
    ],
    "feed_pages": [
        make_feed_page(n, [make_feed_item(f"e{n % 3}", updated=n)], link=f"?p={n}")
        for n in (2, 4, 6, 8)
    ],
    "deliveries": [make_delivery(n, f"e{n % 3}", updated=n) for n in (2, 4, 6, 8)],
    "state_requests": [
        {"request_seq": 2 * n, "source_job_id": "ad", "candidate_event_id": n}
        for n in range(4)
    ],
}


class Pipeline:
    """Appends request sequence numbers to a table, so a batch applied twice yields duplicates."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = str(folder / "landing")
        self.store = TableStore(spark, str(folder / "store"))

    def land(self, request_seq):
        request_df = make_df(self.spark, STATE_REQUESTS, [{"request_seq": request_seq}])
        request_df.write.mode("append").parquet(self.landing)

    def append(self, txn, batch_df):
        txn.append("seen", batch_df.select("request_seq"))

    def catch_up(self, **options):
        stream_df = STATE_REQUESTS.stream(self.spark, self.landing)
        writer = Sink("test", self.append).writer(stream_df, self.store)
        writer.trigger(availableNow=True).start(**options).awaitTermination()

    def seen(self):
        return sorted(
            request_seq for (request_seq,) in collect_tuples(self.store.read("seen"))
        )


@pytest.fixture
def pipeline(spark, tmp_path):
    instance = Pipeline(spark, tmp_path)
    instance.land(1)
    instance.catch_up()
    instance.land(2)
    return instance


@pytest.mark.parametrize("after_commit", [False, True])
def test_failure_before_or_after_commit_causes_no_data_loss_or_duplicates(
    pipeline, monkeypatch, after_commit
):
    commit = Transaction.__exit__

    def crash(txn, *exc_info):
        if after_commit:
            commit(txn, *exc_info)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "__exit__", crash)
        pipeline.catch_up()
    assert pipeline.seen() == ([1, 2] if after_commit else [1])
    pipeline.catch_up()
    assert pipeline.seen() == [1, 2]


def test_new_checkpoint_reprocesses_all_files(pipeline, tmp_path):
    pipeline.catch_up(checkpointLocation=str(tmp_path / "new-checkpoint"))
    assert pipeline.seen() == [1, 1, 2]


@pytest.mark.parametrize("stream_job", STREAM_JOBS, ids=job_name)
def test_restart_after_second_batch_failure_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, stream_job
):
    data_dir = write_tables(tmp_path / "data", **INPUTS)
    baseline_store, interrupted_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("steady", "stopped")
    )
    commit = Transaction.__exit__

    def crash_after_first_batch(txn, *exc_info):
        if interrupted_store.snapshot().position:
            raise ConnectionError
        commit(txn, *exc_info)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "__exit__", crash_after_first_batch)
        stream_job(spark, data_dir, interrupted_store.root, 2)
    resumed_rows = sorted(
        collect_tuples(stream_job(spark, data_dir, interrupted_store.root, 1))
    )
    assert (
        resumed_rows
        == sorted(collect_tuples(stream_job(spark, data_dir, baseline_store.root, 2)))
        != []
    )
    assert stored_rows(interrupted_store) == stored_rows(baseline_store)

    stream_job(spark, data_dir, interrupted_store.root)
    assert interrupted_store.snapshot().version == baseline_store.snapshot().version


@pytest.mark.parametrize("stream_job", STREAM_JOBS[3:], ids=job_name)
def test_replaying_rows_from_another_directory_is_idempotent(
    spark, tmp_path, stream_job
):
    first_df, replayed_df = (
        stream_job(
            spark,
            write_tables(tmp_path / name, **INPUTS),
            str(tmp_path / "store"),
            batch_count,
        )
        for name, batch_count in (("first", 1), ("again", 3))
    )
    assert sorted(collect_tuples(replayed_df)) == sorted(collect_tuples(first_df)) != []


def test_late_arriving_page_is_stored_without_rewinding_cursor(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    pages = INPUTS["feed_pages"]
    for landed_pages in (
        pages[-1:],
        [make_feed_page(1, [make_feed_item("late")], link="?p=1"), *pages[-1:]],
    ):
        result_df = backfill.stream_feed_pages(
            spark, write_tables(tmp_path, feed_pages=landed_pages), store.root, 1
        )
    with store.transaction() as txn:
        batches.store_pages(
            txn, spark.read.parquet(f"{tmp_path}/feed_pages.parquet").limit(1)
        )
    assert collect_dicts(result_df)[0]["inserted_events"] == 2
    assert collect_dicts(store.read("feed_progress"))[0]["next_url"].endswith("?p=8")


def test_view_can_consume_event_log_of_another_store(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **INPUTS)
    source_root = str(tmp_path / "ingested")
    backfill.stream_append_events(spark, data_dir, source_root, 1)
    target_store = TableStore(spark, str(tmp_path / "copy"))
    sink = Sink("copy", lambda txn, batch_df: txn.append("events", batch_df))
    backfill.backfill(FEED_EVENTS, source_root, target_store, sink, 1)
    assert target_store.read("events").count() == len(EVENTS) + 3


@pytest.mark.parametrize("stream_job", STREAM_JOBS[:2], ids=job_name)
def test_scratch_storage_contains_no_contact_details_during_batch(
    spark, tmp_path, monkeypatch, stream_job
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    original_journal = batches._journal
    scratch_rows = []

    def capture_scratch_rows(*args):
        files = (
            file
            for new_path in set(checkpoint_dir.iterdir()) - existing_paths
            for file in new_path.rglob("*.parquet")
        )
        scratch_rows.extend(pq.read_table(file).to_pylist() for file in files)
        return original_journal(*args)

    monkeypatch.setattr(batches, "_journal", capture_scratch_rows)
    stream_job(spark, write_tables(tmp_path, **INPUTS), batch_count=1)
    assert "title" in str(scratch_rows) and FAKE_EMAIL not in str(scratch_rows)


def test_rejects_row_with_null_sequence_number(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_pages=[make_feed_page(1), make_feed_page(2, page_seq=None)]
    )
    with pytest.raises(RejectedInputError, match="null_required: 1"):
        backfill.stream_feed_pages(spark, data_dir)
