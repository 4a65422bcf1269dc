"""Data quality checks and audits for the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobtide.errors import JobtideError
from jobtide.operators import audits, constraints, monitoring
from jobtide.operators.joins import with_global_aggregates
from jobtide.sources.store import TableStore
from jobtide.sources.tables import (
    CURRENT_ADS,
    DELIVERIES,
    FEED_EVENTS,
    FEED_PAGES,
    FEED_PROGRESS,
    JOB_ADS,
)

STORE_CHECKS = "store_checks"
INGESTION_TABLES = (FEED_EVENTS, CURRENT_ADS, FEED_PROGRESS)

_VERIFIED_LOADS_KEY = "verified loads"

# Declared unique keys of the stored tables, plus the identifying columns of the pending input.
_UNIQUE_KEYS = {
    **{table: table.unique for table in (*INGESTION_TABLES, JOB_ADS)},
    DELIVERIES: ("arrival_seq", "source_event_id"),
    FEED_PAGES: ("page_seq",),
}


def verify_ingestion_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the three ingestion tables into a dedicated store and count violations per rule.

    With ``strict``, any violation fails the load and leaves the store unchanged. A store with
    commits from other writers is never overwritten; pass it as ``data_dir`` to verify it.
    """
    transaction = TableStore(spark, output_dir).transaction()
    if transaction.position.get(_VERIFIED_LOADS_KEY, 0) < transaction.version:
        raise JobtideError(
            "The store is in use, and loading it would replace its event log."
        )
    input_dfs = {t.name: t.read(spark, data_dir) for t in INGESTION_TABLES}
    if strict:
        constraints.require_passed(constraints.verify_store(*input_dfs.values()))
    with transaction as tables:
        tables.position[_VERIFIED_LOADS_KEY] = tables.version
        checks = constraints.verify_while_writing(
            *input_dfs.values(), write=tables.replace
        )
        return tables.replace(STORE_CHECKS, checks)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the event log, current table and progress table as a single row."""
    counts = FEED_EVENTS.read(spark, data_dir).selectExpr("count(*) AS event_count")
    counts = with_global_aggregates(
        counts, CURRENT_ADS.read(spark, data_dir), current_count="count(*)"
    )
    return with_global_aggregates(
        counts, FEED_PROGRESS.read(spark, data_dir), progress_count="count(*)"
    )


def check_event_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged events that violate a check constraint, one row per violation."""
    return constraints.check_events(FEED_EVENTS.read(spark, data_dir))


def check_current_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rows that violate a check constraint or do not reference their own event."""
    current = CURRENT_ADS.read(spark, data_dir)
    return constraints.check_current(current, FEED_EVENTS.read(spark, data_dir))


def check_progress_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored cursors that violate a check constraint."""
    return constraints.check_progress(FEED_PROGRESS.read(spark, data_dir))


def check_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid references from current rows to the event log, without reading payloads."""
    current = CURRENT_ADS.read(spark, data_dir)
    events = FEED_EVENTS.read(spark, data_dir)
    return constraints.check_ownership(current, events)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values in the stored tables and the pending input."""
    duplicate_dfs = (
        constraints.check_unique(table.read(spark, data_dir), [key]).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS key_name",
            f"string({key}) AS key_value",
            "row_count",
        )
        for table, keys in _UNIQUE_KEYS.items()
        for key in keys
    )
    return reduce(DataFrame.union, duplicate_dfs)


def guard_event_deletions(
    spark: SparkSession, data_dir: str, retention_days: int = 90
) -> DataFrame:
    """Dry-run the deletion of expired events; those referenced by current rows are blocked."""
    expired = constraints.get_expired_events(
        FEED_EVENTS.read(spark, data_dir), retention_days
    )
    return constraints.check_deletions(expired, CURRENT_ADS.read(spark, data_dir))


def audit_payload_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged payloads that were modified, are corrupt or were never minimised."""
    return audits.audit_payload_hashes(FEED_EVENTS.read(spark, data_dir))


def audit_contact_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged events that still hold contact data after the top-level contact list is removed."""
    return audits.audit_contact_leaks(FEED_EVENTS.read(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys that are added, are removed or change type from month to month."""
    return audits.payload_schema_drift(FEED_EVENTS.read(spark, data_dir))


def nested_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly field additions, removals and type changes in nested objects and arrays."""
    return audits.nested_schema_drift(FEED_EVENTS.read(spark, data_dir))


def ad_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rates, unexpected values and stale data in the current ads."""
    return monitoring.ad_quality_report(CURRENT_ADS.read(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source freshness as daily percentiles of the lag from source change to ingestion."""
    return monitoring.approx_ingest_lag(FEED_EVENTS.read(spark, data_dir))
