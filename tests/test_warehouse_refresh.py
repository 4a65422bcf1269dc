"""An incremental warehouse refresh matches a full rebuild without parsing unchanged payloads."""

import pytest

from jobtide.operators.changes import KeySet
from jobtide.plans import warehouse, warehouse_refresh
from jobtide.session import BROADCAST_BYTES
from jobtide.sources.scratch import scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import CURRENT_ADS, SKILL_CATALOG
from tests.support import (
    assert_same_rows,
    make_current_ad,
    january_timestamp,
    make_df,
    make_isolated_session,
    stored_rows,
    collect_tuples,
    capture_broadcast_keys,
)

CATALOG = [
    {"skill_id": n, "canonical_skill_name": name}
    for n, name in enumerate(["SQL", "Go"])
]


def make_ad(job_id, event_id, title, employer, city, month, status="ACTIVE"):
    fields = {
        "title": title,
        "description": "We work in English." if event_id % 2 else None,
        "employer": dict(zip(("name", "orgnr"), employer)),
        "workLocations": [{"city": city, "county": city}],
        "categories": [{"type": "TRADE", "code": city}],
        "published": f"2025-{month:02}-01T12:00:00Z",
    }
    return make_current_ad(job_id, status, **fields) | {
        "latest_event_id": event_id,
        "last_seen_at": january_timestamp(event_id),
    }


UNCHANGED_ADS = [
    make_ad("same", 1, "SQL Analyst", ["Old Name", "1"], "Bay", 5),
    make_ad("older", 2, "Developer", ["Earlier Name", "2"], "Bay", 6),
]
ADS_BEFORE = [
    make_ad("renames", 3, "Go Developer", ["Old Name", "1"], "Cove", 4),
    make_ad("leaves", 4, "Data Engineer, SQL", ["Later Name", "2"], "Dale", 5),
    make_ad("closes", 5, "AI Lead, Go", ["Only Ad"], "Fell", 6),
    make_ad("vanishes", 6, "Imaging in SQL", ["Gone"], "Glen", 7),
]
ADS_AFTER = [
    make_ad("renames", 11, "SQL Developer", ["New Name", "1"], "Bay", 6),
    make_ad("leaves", 12, "Analyst", ["Third", "3"], "Holm", 5),
    make_ad("closes", 13, None, [], None, 6, status="INACTIVE"),
    make_ad("comes", 15, "Junior Analyst, Go", ["Third", "3"], "Holm", 8),
]


def build_warehouse(spark, root, ads):
    with TableStore(spark, str(root)).transaction() as txn:
        current_df = make_df(spark, CURRENT_ADS, ads)
        catalog_df = make_df(spark, SKILL_CATALOG, CATALOG)
        warehouse.write_warehouse(txn, current_df, catalog_df)
    return TableStore(spark, str(root))


def test_refresh_matches_full_rebuild_after_failed_attempt(
    spark, tmp_path, monkeypatch
):
    store = build_warehouse(spark, tmp_path / "refreshed", UNCHANGED_ADS + ADS_BEFORE)
    # If the refresh reparsed these malformed payloads, the unchanged ads would lose every field.
    malformed_ads = [row | {"current_payload": "?"} for row in UNCHANGED_ADS]
    current_df = make_df(spark, CURRENT_ADS, malformed_ads + ADS_AFTER)
    version = store.snapshot().version
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse_refresh, "_refresh_employers", lambda *args: 1 / 0)
        warehouse_refresh.refresh_warehouse(store, current_df)
    assert store.snapshot().version == version

    assert warehouse_refresh.refresh_warehouse(store, current_df, strict=True) == 5
    assert warehouse_refresh.refresh_warehouse(store, current_df) == 0
    assert stored_rows(store) == stored_rows(
        build_warehouse(spark, tmp_path / "rebuilt", UNCHANGED_ADS + ADS_AFTER)
    )


def test_large_changed_id_set_is_not_broadcast_per_read(spark, tmp_path, monkeypatch):
    # The IDs fit under this threshold for a single broadcast, but not for one per table read.
    session = make_isolated_session(spark, {BROADCAST_BYTES: 2_000})
    store = build_warehouse(session, tmp_path / "refreshed", UNCHANGED_ADS + ADS_BEFORE)
    broadcast_keys_by_table = capture_broadcast_keys(monkeypatch)
    current_df = make_df(session, CURRENT_ADS, UNCHANGED_ADS + ADS_AFTER)
    assert warehouse_refresh.refresh_warehouse(store, current_df, strict=True) == 5
    assert {warehouse.FACT_TABLE, warehouse.WAREHOUSE_CHECKS} <= set(
        broadcast_keys_by_table
    )
    assert [
        name
        for name, keys in broadcast_keys_by_table.items()
        if "source_job_id" in keys
    ] == []
    assert stored_rows(store) == stored_rows(
        build_warehouse(spark, tmp_path / "rebuilt", UNCHANGED_ADS + ADS_AFTER)
    )


@pytest.mark.parametrize("upserted", [4, 2, 0])
def test_base_files_are_read_only_for_ads_not_upserted(spark, upserted):
    with TableStore(spark).transaction() as txn:
        base_df = make_df(
            spark,
            CURRENT_ADS,
            UNCHANGED_ADS + ADS_BEFORE[:upserted] + ADS_AFTER[upserted:],
        )
        base_files = txn.replace(CURRENT_ADS.name, base_df).inputFiles()
        if upserted:
            updates_df = make_df(spark, CURRENT_ADS, ADS_AFTER[:upserted])
            txn.upsert(CURRENT_ADS.name, updates_df, CURRENT_ADS.unique)
    expected_df = make_df(spark, CURRENT_ADS, ADS_AFTER)
    with scratch_folder(spark, "test") as scratch:
        ad_keys = KeySet(expected_df.select("source_job_id"), scratch)
        actual_df = warehouse_refresh._read_current_rows(txn, ad_keys)
        assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))
        assert set(base_files).isdisjoint(actual_df.inputFiles()) == (
            upserted == len(ADS_AFTER)
        )
