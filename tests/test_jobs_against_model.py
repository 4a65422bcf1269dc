"""Compare each job's output with its brute-force reference model."""

import pytest

from jobtide.plans import (
    feed,
    history,
    incremental,
    ingestion,
    learning,
    quality,
    refresh,
    search,
    warehouse,
    warehouse_refresh,
)
from jobtide.streaming import backfill
from tests.model import feed as feed_model
from tests.model import history as history_model
from tests.model import ingestion as ingestion_model
from tests.model import quality as quality_model
from tests.model import search as search_model
from tests.model import warehouse as warehouse_model
from tests.support import assert_same_rows, job_name, read_tables, collect_tuples

REFERENCE_MODELS = {
    feed.audit_page_urls: feed_model.audit_page_urls,
    feed.validate_feed_pages: feed_model.validate_feed_pages,
    feed.resolve_next_links: feed_model.resolve_next_links,
    feed.map_feed_items: feed_model.map_feed_items,
    feed.feed_poll_health: feed_model.feed_poll_health,
    feed.feed_page_chains: feed_model.feed_page_chains,
    feed.prepare_payloads: feed_model.prepare_payloads,
    ingestion.ingest_feed_pages: ingestion_model.ingest_feed_pages,
    ingestion.ingest_deliveries: ingestion_model.ingest_deliveries,
    ingestion.resume_interrupted_ingest: ingestion_model.resume_interrupted_ingest,
    ingestion.merge_current_ads: ingestion_model.merge_current_ads,
    ingestion.advance_feed_progress: ingestion_model.advance_feed_progress,
    ingestion.state_change_outcomes: ingestion_model.state_change_outcomes,
    ingestion.redelivery_conflicts: ingestion_model.redelivery_conflicts,
    ingestion.run_metrics: ingestion_model.run_metrics,
    incremental.resume_from_feed_progress: ingestion_model.resume_from_feed_progress,
    incremental.ingest_landed_files: ingestion_model.ingest_landed_files,
    history.backfill_market_history: history_model.backfill_market_history,
    history.replay_current_ads: history_model.replay_current_ads,
    history.reconcile_current_ads: history_model.reconcile_current_ads,
    history.open_vacancies_by_day: history_model.open_vacancies_by_day,
    history.closed_ad_history: history_model.closed_ad_history,
    history.payload_field_changes: history_model.payload_field_changes,
    quality.verify_ingestion_store: quality_model.verify_ingestion_store,
    quality.check_event_constraints: quality_model.check_event_constraints,
    quality.check_current_constraints: quality_model.check_current_constraints,
    quality.check_progress_constraints: quality_model.check_progress_constraints,
    quality.audit_payload_hashes: quality_model.audit_payload_hashes,
    quality.audit_contact_leaks: quality_model.audit_contact_leaks,
    quality.payload_schema_drift: quality_model.payload_schema_drift,
    quality.nested_schema_drift: quality_model.nested_schema_drift,
    quality.ad_quality_report: quality_model.ad_quality_report,
    refresh.scheduled_refresh: quality_model.scheduled_refresh,
    refresh.scheduled_update: quality_model.scheduled_refresh,
    warehouse.build_warehouse: warehouse_model.build_warehouse,
    warehouse_refresh.refresh_warehouse_incrementally: quality_model.refreshed_facts,
    warehouse.find_employer_spellings: warehouse_model.find_employer_spellings,
    warehouse.stage_job_ads: warehouse_model.stage_job_ads,
    warehouse.dim_employers: warehouse_model.dim_employers,
    warehouse.resolve_employers: warehouse_model.resolve_employers,
    warehouse.dim_locations: warehouse_model.dim_locations,
    warehouse.ad_locations: warehouse_model.ad_locations,
    warehouse.ad_occupations: warehouse_model.ad_occupations,
    warehouse.extract_ad_skills: warehouse_model.extract_ad_skills,
    warehouse.classify_ads_by_rules: warehouse_model.classify_ads_by_rules,
    warehouse.role_location_summary: warehouse_model.role_location_summary,
    warehouse.coverage_report: warehouse_model.coverage_report,
    warehouse.publish_open_vacancies: warehouse_model.publish_open_vacancies,
    learning.evaluate_rule_labels: warehouse_model.evaluate_rule_labels,
    search.search_open_vacancies: search_model.search_open_vacancies,
    search.retrieve_evidence: search_model.retrieve_evidence,
    search.build_word_index: search_model.build_word_index,
    search.hybrid_retrieve_evidence: search_model.hybrid_retrieve_evidence,
    search.detect_unsupported_answers: search_model.detect_unsupported_answers,
    backfill.stream_feed_pages: ingestion_model.stream_feed_pages,
    backfill.stream_ingest_deliveries: ingestion_model.ingest_deliveries,
    backfill.stream_append_events: ingestion_model.stream_append_events,
    backfill.stream_state_changes: ingestion_model.state_change_outcomes,
    backfill.stream_open_vacancy_counts: history_model.stream_open_vacancy_counts,
    backfill.stream_vacancy_alerts: search_model.stream_vacancy_alerts,
}


@pytest.mark.parametrize("job", REFERENCE_MODELS, ids=job_name)
def test_job_matches_reference_model(job, data_dir, result):
    # These two columns have implementation-defined values and are tested separately.
    columns = [
        name
        for name in result.column_names
        if name not in ("location_id", "confidence")
    ]
    assert_same_rows(
        collect_tuples(result.select(columns)),
        REFERENCE_MODELS[job](read_tables(data_dir)),
    )
