"""Ad history queries and backfills based on the event log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import audits, current_state, history
from jobtide.operators.market_history import weekly_market_history
from jobtide.sources.scratch import scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import CURRENT_ADS, FEED_EVENTS, SKILL_CATALOG

MARKET_HISTORY = "market_history"


def replay_current_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the current table from the event log alone, write it and return it.

    If there are too many ads to broadcast, the store's log is permanently bucketed first.
    """
    store = TableStore(spark, output_dir).starting_from(data_dir, FEED_EVENTS)
    with scratch_folder(spark, "replay") as scratch, store.transaction() as tables:
        pointers, scope = history.replay_pointers(
            tables.read(FEED_EVENTS.name), scratch
        )
        if not scope.is_small(pointers):
            tables.bucket(FEED_EVENTS.name)
        rebuilt_ads = current_state.build_current_rows(
            pointers, tables.parts(FEED_EVENTS.name), scope
        )
        return tables.replace(CURRENT_ADS.name, rebuilt_ads)


def backfill_market_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``market_history`` with weekly open ads by role, level, language, city and skill."""
    log = FEED_EVENTS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    with (
        scratch_folder(spark, "history") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        weekly_history = weekly_market_history(
            log, catalog, scratch, FEED_EVENTS.parts(spark, data_dir)
        )
        weekly_history = tables.replace(MARKET_HISTORY, weekly_history)
    return weekly_history.drop("label_source")


def reconcile_current_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose stored current row differs from a replay of their history."""
    current = CURRENT_ADS.read(spark, data_dir)
    log = FEED_EVENTS.read(spark, data_dir)
    return history.reconcile_current(current, log)


def current_with_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current ad to the logged event it references."""
    current = CURRENT_ADS.read(spark, data_dir)
    log = FEED_EVENTS.read(spark, data_dir)
    return current_state.join_current_events(current, log)


def event_history(
    spark: SparkSession, data_dir: str, job_ids: Collection[str] | None = None
) -> DataFrame:
    """Return each ad's events numbered in storage order, optionally filtered to ``job_ids``."""
    log = FEED_EVENTS.read(spark, data_dir)
    if job_ids is not None:
        log = log.where(log["source_job_id"].isin(*job_ids))
    return history.event_history(log)


def versions_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged events and current rows for each ad."""
    current = CURRENT_ADS.read(spark, data_dir)
    log = FEED_EVENTS.read(spark, data_dir)
    return history.count_versions_per_ad(log, current)


def ad_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the event log to validity intervals for point-in-time ad queries."""
    return history.version_intervals(FEED_EVENTS.read(spark, data_dir))


def open_vacancies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads that opened, closed and remained open on each day."""
    return history.open_vacancies_by_day(FEED_EVENTS.read(spark, data_dir))


def closed_ad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each closed ad was open, with its title and employer before masking."""
    log = FEED_EVENTS.read(spark, data_dir)
    return history.closed_ad_history(log, FEED_EVENTS.parts(spark, data_dir))


def payload_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields added, removed or changed across ad versions."""
    return audits.payload_field_changes(FEED_EVENTS.read(spark, data_dir))
