"""Test that a scheduled incremental update produces the same results as a full rebuild."""

import pytest

from jobtide.operators.monitoring import ad_quality_report
from jobtide.plans import refresh
from jobtide.plans.log_checks import CHECKED_FILES
from jobtide.plans.quality import STORE_CHECKS
from jobtide.plans.warehouse import FACT_TABLE, STAGED_TABLE, WAREHOUSE_CHECKS
from jobtide.plans.warehouse_refresh import needs_rebuild
from jobtide.session import run_concurrently
from jobtide.sources.store import TableStore
from jobtide.sources.tables import CURRENT_ADS, SKILL_CATALOG
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def runs(spark, data_dirs):
    """Return (store, counts) for a full rebuild and for an incremental update."""

    def run_job(job):
        store = TableStore(spark)
        return store, collect_tuples(job(spark, data_dirs["sample"], store.root))

    return run_concurrently(
        spark,
        lambda: run_job(refresh.scheduled_refresh),
        lambda: run_job(refresh.scheduled_update),
    )


def collect_sorted_rows(df):
    return sorted(collect_tuples(df), key=str)


def test_incremental_update_matches_full_rebuild(runs):
    (rebuilt_store, expected_counts), (updated_store, actual_counts) = runs
    assert actual_counts == expected_counts
    for name in (
        STAGED_TABLE,
        FACT_TABLE,
        WAREHOUSE_CHECKS,
        STORE_CHECKS,
        refresh.AD_QUALITY,
    ):
        assert collect_sorted_rows(updated_store.read(name)) == collect_sorted_rows(
            rebuilt_store.read(name)
        )
    checked_count_df = updated_store.read(CHECKED_FILES).selectExpr("sum(row_count)")
    assert collect_tuples(checked_count_df) == [
        (updated_store.read("feed_events").count(),)
    ]


def test_staging_quality_metrics_match_quality_report(runs):
    (store, _), _ = runs
    report_df = ad_quality_report(store.read(CURRENT_ADS.name))
    assert collect_sorted_rows(store.read(refresh.AD_QUALITY)) == collect_sorted_rows(
        report_df
    )


def test_only_missing_warehouse_or_changed_catalog_requires_rebuild(
    spark, data_dirs, runs
):
    snapshot = runs[1][0].snapshot()
    catalog_df = SKILL_CATALOG.read(spark, data_dirs["sample"])
    assert not needs_rebuild(snapshot, catalog_df)
    assert needs_rebuild(snapshot, catalog_df.where("skill_id % 2 = 0"))
    assert needs_rebuild(TableStore(spark).snapshot(), catalog_df)
