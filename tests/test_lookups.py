"""Test that small batches skip most of a large event log and large batches shuffle no stored payloads."""

import re
from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobtide.operators.joins import BatchScope
from jobtide.plans import batches, history, ingestion
from jobtide.session import BROADCAST_BYTES, BUCKET_ROWS, PUSHED_KEYS
from jobtide.sources.store import TableStore, Transaction
from jobtide.sources.tables import DELIVERIES
from jobtide.streaming import backfill
from tests.model import history as history_model
from tests.model import ingestion as model
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_df,
    read_tables,
    make_isolated_session,
    collect_tuples,
)

NO_BROADCAST_CONF = {
    BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BUCKET_ROWS: 300,
}


def create_populated_store(spark, root, num_events):
    events_df = spark.range(num_events, numPartitions=4).selectExpr(
        "id AS event_id",
        "md5(string(id)) AS source_event_id",
        "md5('ad-' || id) AS source_job_id",
        "'page' AS feed_page_id",
        "'ACTIVE' AS source_status",
        "TIMESTAMP '2025-01-01 00:00:00Z' AS source_updated_at",
        "source_updated_at AS ingested_at",
        "sha2(string(id), 256) AS payload_hash",
        "'{}' AS payload",
        "true AS contact_data_removed",
    )
    current_ads_df = events_df.where("event_id % 10 = 0").selectExpr(
        "source_job_id",
        "event_id AS latest_event_id",
        "source_status",
        "source_updated_at",
        "ingested_at AS first_seen_at",
        "ingested_at AS last_seen_at",
        "payload AS current_payload",
    )
    store = TableStore(spark, str(root))
    with store.transaction() as txn:
        txn.replace("feed_events", events_df)
        txn.replace("current_ads", current_ads_df)
        batches.store_deliveries(
            txn, make_df(spark, DELIVERIES, [make_delivery(0, "first")])
        )
    return store


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def get_compressed_column_size(directory, column):
    footers = (pq.read_metadata(file) for file in Path(directory).rglob("*.parquet"))
    return sum(
        footer.row_group(group_index)
        .column(footer.schema.names.index(column))
        .total_compressed_size
        for footer in footers
        for group_index in range(footer.num_row_groups)
    )


def get_shuffled_columns(df):
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"Exchange\nInput .*", plan))))


def test_key_pushdown_skips_most_key_bytes_of_large_log(spark, tmp_path):
    # Vectored reads bypass Hadoop's byte counters.
    session = make_isolated_session(
        spark, {"parquet.hadoop.vectored.io.enabled": "false"}
    )
    store = create_populated_store(session, tmp_path, 1_200_000)
    bytes_read = {}
    existing_event_id, existing_job_id = (
        md5(text).hexdigest() for text in (b"70", b"ad-70")
    )
    rows = [
        make_delivery(n, md5(b"new %d" % n).hexdigest(), md5(b"%d" % n).hexdigest())
        for n in range(2, 1_001)
    ]
    batch_df = make_df(
        session,
        DELIVERIES,
        [make_delivery(1, existing_event_id, existing_job_id), *rows],
    )
    for pushdown_limit in (0, 10_000):
        session.conf.set(PUSHED_KEYS, pushdown_limit)
        bytes_before = get_bytes_read(spark)
        counts = batches.store_deliveries(store.transaction(), batch_df).counts
        bytes_read[pushdown_limit] = get_bytes_read(spark) - bytes_before
        assert (counts["records_duplicate"], counts["ads_created"]) == (1, 999)
    assert bytes_read[10_000] < bytes_read[0] / 8

    bytes_before = get_bytes_read(spark)
    scope = BatchScope(1_000, stored_rows=1_200_000)
    filtered_df = scope.narrow(store.read("feed_events"), batch_df, "source_event_id")
    assert collect_tuples(filtered_df.select("event_id")) == [(70,)]
    key_bytes = get_compressed_column_size(tmp_path / "feed_events", "source_event_id")
    assert get_bytes_read(spark) - bytes_before < key_bytes / 3


@pytest.mark.parametrize(
    "odd_key", ["it's a \\ ${key}\n\0😀", "too long to be listed " * 20]
)
def test_narrow_matches_keys_with_or_without_pushdown(spark, odd_key):
    table_df = spark.createDataFrame(
        [(odd_key,), ("a",), ("b",), (None,)], "key string"
    ).coalesce(1)
    batch_df = table_df.where("NOT key <=> 'b'")
    filtered_df = BatchScope(3, stored_rows=1_000).narrow(table_df, batch_df, "key")
    assert_same_rows(collect_tuples(filtered_df), [(odd_key,), ("a",)])


def test_ingestion_with_key_pushdown_matches_model(spark, data_dirs, tmp_path):
    ingestion.organise_event_log(spark, data_dirs["sample"], str(tmp_path))
    summary = backfill.stream_ingest_deliveries(
        spark, data_dirs["sample"], str(tmp_path), 5
    )
    assert_same_rows(
        collect_tuples(summary),
        model.ingest_deliveries(read_tables(data_dirs["sample"])),
    )


def test_stored_payloads_are_not_shuffled_when_broadcast_is_disabled(
    spark, data_dirs, tmp_path, monkeypatch
):
    session = make_isolated_session(spark, NO_BROADCAST_CONF)
    data_dir = data_dirs["sample"]
    root = str(tmp_path)
    ingestion.organise_event_log(session, data_dir, root)
    shuffled_columns, original_write, input_tables = (
        set(),
        Transaction._write,
        read_tables(data_dir),
    )

    def spy_write(txn, name, df, *args):
        shuffled_columns.update(get_shuffled_columns(df))
        return original_write(txn, name, df, *args)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    for result, reference_model in (
        (history.closed_ad_history(session, root), history_model.closed_ad_history),
        (ingestion.merge_current_ads(session, data_dir, root), model.merge_current_ads),
        (
            history.replay_current_ads(session, data_dir, root),
            history_model.replay_current_ads,
        ),
    ):
        assert_same_rows(collect_tuples(result), reference_model(input_tables))
        shuffled_columns |= get_shuffled_columns(result)
    assert "event_id" in shuffled_columns and not shuffled_columns & {
        "payload",
        "current_payload",
    }
    assert session.catalog.listTables() == []
