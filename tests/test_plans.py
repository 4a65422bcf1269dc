"""Test the physical plan properties that determine whether a job scales."""

import re
from functools import partial

import pytest

from jobtide.operators import dimensions, history, marts
from jobtide.operators.joins import BatchScope
from jobtide.plans import demand, feed, ingestion, market, search, warehouse
from jobtide.session import BROADCAST_BYTES
from jobtide.sources.scratch import materialize
from jobtide.sources.store import TableStore
from jobtide.sources.tables import FEED_EVENTS
from tests.support import (
    assert_same_rows,
    job_name,
    sample_dir,
    make_isolated_session,
    collect_tuples,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark):
    session = make_isolated_session(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": 999}
    )
    return lambda job: get_executed_plan(job(session, sample_dir("sf0.001")))


@pytest.mark.parametrize("section", dict.fromkeys(market.REPORT_SECTIONS), ids=job_name)
def test_analyses_avoid_python_udfs_and_cross_joins(plan, section):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan(getattr(market, section.__name__))
    )


@pytest.mark.parametrize(
    "job",
    [demand.skill_pairs, warehouse.extract_ad_skills, search.retrieve_evidence],
    ids=job_name,
)
def test_matching_avoids_cross_joins(plan, job):
    assert not re.search("Cartesian|NestedLoop", plan(job))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(market.skill_frequency)
    assert "EqualTo(active_status,true)" in plan_text
    assert "ReadSchema: struct<skills:array<string>,active_status:boolean>" in plan_text


@pytest.mark.parametrize(
    "job",
    [feed.map_feed_items, feed.resolve_next_links, feed.prepare_payloads],
    ids=job_name,
)
def test_raw_input_is_parsed_once_and_before_any_shuffle(plan, job):
    _, parser_input_plan = plan(job).split("ArrowEvalPython")
    assert "Exchange" not in parser_input_plan


def test_job_id_filter_is_pushed_down_before_payload_parsing(plan):
    plan_text = plan(partial(warehouse.stage_job_ads, job_ids=["wanted"]))
    assert "EqualTo(source_job_id,wanted)" in plan_text


def test_replay_does_not_shuffle_payloads(plan):
    plan_text = plan(
        lambda session, data_dir: history.replay_current(
            FEED_EVENTS.read(session, data_dir)
        )
    )
    join, *_, scan = re.findall(
        r"(?m)^[ +-]*(\w*Join|\w*Exchange|FileScan)(.*)", plan_text
    )
    assert join[0] == "BroadcastHashJoin" and "payload:string" in scan[1]
    assert "SortMergeJoin" not in plan_text and plan_text.count("payload:string") == 1


def test_small_batch_semi_joins_stored_tables_without_reading_payloads(plan):
    plan_text = plan(ingestion.state_change_outcomes)
    semi_join_keys = re.findall(
        r"BroadcastHashJoin \[xxhash64\((\w+).* LeftSemi", plan_text
    )
    assert set(semi_join_keys) == {"candidate_event_id", "source_job_id", "event_id"}
    assert "payload" not in plan_text


def test_table_is_filtered_before_merging_upserts(spark, tmp_path):
    session = make_isolated_session(spark, NO_AUTO_BROADCAST_CONF)
    with TableStore(session, str(tmp_path)).transaction() as txn:
        txn.replace("rows", session.range(100))
        txn.upsert("rows", session.range(2), ["id"])
    filtered_df = txn.read("rows", BatchScope(3).only(session.range(3), "id"))
    assert "LeftSemi" in get_executed_plan(filtered_df).split("LeftAnti")[1]
    assert sorted(collect_tuples(filtered_df)) == [(0,), (1,), (2,)]


def test_row_numbering_and_sorting_share_one_shuffle(large_spark):
    plan_text = get_executed_plan(
        market.recency_positions(large_spark, sample_dir("sf0.001"))
    )
    assert plan_text.count("Exchange rangepartitioning") == 1
    assert re.search(r"Window .*\[role_family#\d+, _slice#\d+", plan_text)


def test_skewed_employer_join_is_salted(spark):
    session = make_isolated_session(spark, NO_AUTO_BROADCAST_CONF)
    unused_columns = """title employer_name sector role_family experience_level working_language
        publication_date expiry_date label_source canonical_skill_name"""
    ads_df = session.range(9_000, numPartitions=8).selectExpr(
        "string(id) AS source_job_id",
        "string(IF(id % 3 = 0, 0, id)) AS organisation_number",
        "array(struct('A' AS city)) AS locations",
        "now() AS last_seen_at",
        "true AS active_status",
        *(f"'' AS {column}" for column in unused_columns.split()),
    )
    employers_df = materialize(dimensions.dim_employers(ads_df))
    broadcast_df = marts.enrich_ads(ads_df, employers_df, ads_df)
    assert len(broadcast_df.collect()) == 9_000

    session.conf.set(BROADCAST_BYTES, 0)
    salted_df = marts.enrich_ads(ads_df, employers_df, ads_df)
    assert re.search(
        r"hashpartitioning\(employer_key#\d+, _salt", get_executed_plan(salted_df)
    )
    results = (
        collect_tuples(df.select("source_job_id", "employer"))
        for df in (salted_df, broadcast_df)
    )
    assert_same_rows(*results)
