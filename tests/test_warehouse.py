"""Tests for the persisted warehouse tables."""

import pytest

from jobtide.operators import marts
from jobtide.plans import market, warehouse
from jobtide.sources.store import TableStore
from tests.model import warehouse as model
from tests.support import (
    FAKE_EMAIL,
    assert_same_rows,
    make_current_ad,
    collect_dicts,
    read_tables,
    stored_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(data_dirs):
    return read_tables(data_dirs["awkward"])


@pytest.fixture(scope="module")
def store(spark, data_dirs, tmp_path_factory):
    """Return a warehouse built twice at the same root path."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    for _ in range(2):
        warehouse.build_warehouse(spark, data_dirs["awkward"], root, strict=True)
    return TableStore(spark, root)


def test_rebuild_overwrites_tables(store, inputs):
    fact_df = store.read(warehouse.FACT_TABLE)
    assert_same_rows(
        collect_tuples(fact_df),
        [(*row, "derived") for row in model.build_warehouse(inputs)],
    )
    summary_df = store.read("mart_role_location_summary")
    assert_same_rows(collect_tuples(summary_df), model.role_location_summary(inputs))
    assert all(
        0 < row["confidence"] <= 1 for row in collect_dicts(store.read("ad_skills"))
    )


def test_location_ids_are_stable_and_join_bridge_to_dimension(
    spark, data_dirs, store, inputs
):
    rebuilt_dim_df = warehouse.dim_locations(spark, data_dirs["awkward"])
    locations_df = store.read("ad_locations").join(rebuilt_dim_df, "location_id")
    assert_same_rows(
        collect_tuples(
            locations_df.select(
                "source_job_id", "country", "county", "municipality", "city"
            )
        ),
        [
            (ad["source_job_id"], *location)
            for ad in model.ads(inputs)
            for location in ad["places"]
        ],
    )


def test_market_analyses_include_all_warehouse_ads(spark, store, inputs):
    assert any(ad["employer"] is None for ad in collect_dicts(store.read("job_ads")))
    totals = collect_dicts(market.status_by_role(spark, store.root))
    assert sum(row["total_advertisements"] for row in totals) == len(
        inputs["current_ads"]
    )
    assert len(collect_tuples(market.market_analysis_report(spark, store.root))) == 21


def test_job_ids_are_unique_despite_hash_collisions(store):
    fact_df = store.read(warehouse.FACT_TABLE)
    job_ids = collect_tuples(
        marts.flatten_job_ads(fact_df.union(fact_df)).select("job_id")
    )
    assert len(set(job_ids)) == len(job_ids)


def test_whole_word_matching_respects_unicode_word_boundaries(spark, tmp_path):
    default_labels = ("Other", "Unclear")
    expected_by_title = {
        "BİLGİ uzmanı": default_labels,
        "𠀀ai": default_labels,
        "𠀀lead": default_labels,
        "😀AI😀lead": ("Applied AI", "Senior"),
    }
    data_dir = write_tables(
        tmp_path, current_ads=[make_current_ad(t, title=t) for t in expected_by_title]
    )
    labels = collect_tuples(warehouse.classify_ads_by_rules(spark, data_dir))
    assert {row[0]: row[1:3] for row in labels} == expected_by_title


def test_export_overwrites_previous_export_and_redacts_contact_details(spark, tmp_path):
    ad = {"description": f"Ask {FAKE_EMAIL}", "employer": {"name": FAKE_EMAIL}}
    store = TableStore(spark, str(tmp_path / "export"))
    for status in ("ACTIVE", "INACTIVE"):
        ads = [make_current_ad("stays", **ad), make_current_ad("closes", status, **ad)]
        warehouse.publish_open_vacancies(
            spark, write_tables(tmp_path, current_ads=ads), store.root
        )
    [row] = collect_dicts(store.read(warehouse.OPEN_VACANCIES))
    assert (row["description"], row["redaction_count"], row["label_source"]) == (
        "Ask [email]",
        2,
        "derived",
    )
    assert (
        collect_dicts(store.read(warehouse.OPEN_VACANCIES_NOTE))[0]["scope"]
        == market.SCOPE_NOTE
    )
    assert FAKE_EMAIL not in str(stored_rows(store))


def test_quality_checks_detect_corrupted_tables(store):
    txn = store.transaction()
    fact_df = txn.read(warehouse.FACT_TABLE)
    txn.append(
        warehouse.FACT_TABLE, fact_df.replace("Other", "Misc").replace("Unclear", None)
    )
    txn.replace("dim_skills", txn.read("dim_skills").where("false"))
    failed_checks_df = (
        warehouse.check_warehouse(txn)
        .where("NOT passed")
        .select("table_name", "rule_name")
    )
    assert sorted(collect_tuples(failed_checks_df)) == [
        ("ad_skills", "missing_from_dim_skills"),
        ("fact_job_ads", "duplicate_key"),
        ("fact_job_ads", "null_required"),
        ("fact_job_ads", "unexpected_role_family"),
    ]


def test_violations_observed_on_write_match_full_scan(spark, data_dirs, monkeypatch):
    original_fact_job_ads = marts.fact_job_ads

    def build_corrupted_facts(*tables):
        return (
            original_fact_job_ads(*tables)
            .replace("Other", "Misc")
            .replace("Unclear", None)
        )

    monkeypatch.setattr(marts, "fact_job_ads", build_corrupted_facts)
    store = TableStore(spark)
    warehouse.build_warehouse(spark, data_dirs["awkward"], store.root)
    observed = sorted(collect_tuples(store.read(warehouse.WAREHOUSE_CHECKS)))
    assert observed == sorted(
        collect_tuples(warehouse.check_warehouse(store.snapshot()))
    )
    failed_rules = [rule for _, rule, _, _, passed in observed if not passed]
    assert failed_rules == ["null_required", "unexpected_role_family"]
