"""Tests for filtering and joining stored tables at different batch sizes."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from jobtide.operators import current_state, joins
from jobtide.operators.joins import BatchScope
from jobtide.plans import ingestion
from jobtide.session import BROADCAST_BYTES
from jobtide.sources.tables import CURRENT_ADS, FEED_EVENTS, STATE_REQUESTS
from jobtide.streaming import backfill
from tests.model import history as history_model
from tests.model import ingestion as ingestion_model
from tests.support import (
    assert_same_rows,
    job_name,
    read_tables,
    make_isolated_session,
    collect_tuples,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

REFERENCE_MODELS = {
    ingestion.ingest_deliveries: ingestion_model.ingest_deliveries,
    ingestion.merge_current_ads: ingestion_model.merge_current_ads,
    backfill.stream_open_vacancy_counts: history_model.stream_open_vacancy_counts,
}


def keys(spark, count):
    return spark.range(count).selectExpr("string(id) AS key")


@pytest.mark.parametrize("budget", [64_000, 640])
def test_narrow_keeps_only_rows_matching_batch_keys(spark, budget):
    session = make_isolated_session(spark, {BROADCAST_BYTES: budget})
    filtered_df = BatchScope(1_000).narrow(
        keys(session, 20_000), keys(session, 1_000), "key"
    )
    assert {int(key) for (key,) in collect_tuples(filtered_df)} == set(range(1_000))


@pytest.mark.parametrize("ingest", REFERENCE_MODELS, ids=job_name)
def test_results_match_model_near_broadcast_threshold(spark, data_dirs, ingest):
    result = ingest(
        make_isolated_session(spark, {BROADCAST_BYTES: 1_024}), data_dirs["awkward"]
    )
    assert_same_rows(
        collect_tuples(result),
        REFERENCE_MODELS[ingest](read_tables(data_dirs["awkward"])),
    )


@pytest.mark.parametrize(
    "look_up, table",
    [
        (current_state.resolve_candidates, STATE_REQUESTS),
        (current_state.incumbents, CURRENT_ADS),
    ],
)
def test_events_are_broadcast_only_for_small_batches(spark, data_dirs, look_up, table):
    batch_df, events_df = (
        source.read(spark, data_dirs["awkward"]) for source in (table, FEED_EVENTS)
    )
    small_scope_df, large_scope_df = (
        look_up(batch_df, events_df, BatchScope(size)) for size in (100, 200_000)
    )
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (small_scope_df, large_scope_df)
    )
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]
    assert_same_rows(
        map(str, collect_tuples(large_scope_df)),
        map(str, collect_tuples(small_scope_df)),
    )


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    session = make_isolated_session(spark, {BROADCAST_BYTES: 1_000})
    assert joins.fits_broadcast(keys(session, 10))
    assert not joins.fits_broadcast(
        keys(session, 1).selectExpr("repeat(key, 1000) AS key")
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = make_isolated_session(spark, SHUFFLE_JOIN_CONF)
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = joins.salted_join(
        skewed_df, session.range(20_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    result = collect_tuples(
        joined_df.select("id", "key", "value", spark_partition_id())
    )
    assert sorted(row[0] for row in result) == list(range(30_000))
    assert all(value == (-key if key < 20_000 else None) for _, key, value, _ in result)
    assert (
        max(
            Counter(
                partition_id for _, key, _, partition_id in result if key == 0
            ).values()
        )
        < 5_000
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = make_isolated_session(spark, SHUFFLE_JOIN_CONF)
    skewed_df = session.range(32_000, numPartitions=32).selectExpr("0L AS key")
    joined_df = joins.salted_join(skewed_df, session.range(5).toDF("key"), "key")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 16_000


def test_table_is_split_into_broadcastable_slices(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SMALLEST_SLICE_BYTES", 1)
    df = keys(make_isolated_session(spark, {BROADCAST_BYTES: 8_000}), 1_000)
    slices = [
        collect_tuples(slice_df) for _, slice_df in joins.broadcast_slices(df, "key")
    ]
    assert len(slices) == 3 and sorted(sum(slices, [])) == sorted(collect_tuples(df))
