"""Running a stream over a table that already exists, to start a new view or to catch up.

The table's new files are streamed from where they lie, one range of the sequence column at a time,
so no raw row is copied. Each batch commits how far it got. A job that is called again on the same
store takes no row of a file twice, whether it was stopped, further files have landed, or both.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.current_state import select_request_outcomes
from jobtide.operators.search import SavedSearches
from jobtide.plans import batches
from jobtide.plans.backlog import Backlog
from jobtide.plans.ingestion import summarise_store
from jobtide.sources.scratch import scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import (
    CURRENT_ADS,
    DELIVERIES,
    FEED_EVENTS,
    FEED_PAGES,
    FEED_PROGRESS,
    SEARCH_QUESTIONS,
    SKILL_CATALOG,
    STATE_REQUESTS,
    Table,
)
from jobtide.streaming import ingestion, vacancies
from jobtide.streaming.sink import Sink

DEFAULT_BATCH_COUNT = 3


def backfill(
    table: Table,
    data_dir: str,
    store: TableStore,
    sink: Sink,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Stream a table's unprocessed rows to ``sink`` in up to ``batch_count`` micro-batches."""
    snapshot = store.snapshot()
    backlog = Backlog.of_table(snapshot, table, data_dir, sink.name)
    if not backlog:
        if backlog.is_due(snapshot):
            with store.transaction() as txn:
                batches.ingest_backlog(txn, backlog, sink.apply_batch)
        return
    stream = backlog.stream()
    for range_filter, range_end in backlog.batches(batch_count):
        # Ranges share files, so each runs as a separate query; the store tracks where to resume.
        with scratch_folder(store.spark, "backfill") as checkpoint_dir:
            writer = sink.writer(
                stream.where(range_filter),
                store,
                partial(backlog.mark_taken, up_to=range_end),
            )
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_dir.path
            )
            query.awaitTermination()


def stream_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Ingest feed responses as a stream and return each feed's cursor and inserted event count."""
    store = TableStore(spark, output_dir)
    store.starting_from(data_dir, FEED_EVENTS, CURRENT_ADS, FEED_PROGRESS)
    backfill(FEED_PAGES, data_dir, store, ingestion.page_sink(), batch_count)
    inserted = store.read(batches.JOURNAL).where("outcome = 'inserted'")
    return (
        store.read(FEED_PROGRESS.name)
        .join(inserted.groupBy("feed_name").count(), "feed_name", "left")
        .select("*", *aliased_columns(inserted_events="coalesce(count, 0)"))
        .drop("updated_at", "page_seq", "count")
    )


def stream_ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream deliveries into the event log and current state, and return a summary per ad."""
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    backfill(DELIVERIES, data_dir, store, ingestion.delivery_sink(), batch_count)
    return summarise_store(store)


def stream_append_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Append streamed deliveries to the event log and return the inserted events."""
    store = TableStore(spark, output_dir).starting_from(data_dir, FEED_EVENTS)
    backfill(DELIVERIES, data_dir, store, ingestion.event_sink(), batch_count)
    inserted = store.read(batches.APPEND_JOURNAL).where("outcome = 'inserted'")
    arrival_seqs = inserted.selectExpr("delivery_id AS event_id", "arrival_seq")
    return arrival_seqs.join(store.read(FEED_EVENTS.name), "event_id").selectExpr(
        "source_event_id",
        "arrival_seq",
        "source_job_id",
        "feed_page_id",
        "source_status",
        "source_updated_at",
        "ingested_at",
        "payload_hash",
    )


def stream_state_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Process streamed state requests and return all emitted outcomes."""
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    backfill(STATE_REQUESTS, data_dir, store, ingestion.request_sink(), batch_count)
    return select_request_outcomes(store.read(batches.REQUEST_OUTCOMES))


def stream_open_vacancy_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the event log and return the current count of open vacancies per employer."""
    store = TableStore(spark, output_dir)
    backfill(FEED_EVENTS, data_dir, store, vacancies.vacancy_count_sink(), batch_count)
    return store.read(vacancies.OPEN_VACANCY_COUNTS)


def stream_vacancy_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the event log and return one alert per matching (saved search, ad) pair."""
    store = TableStore(spark, output_dir)
    questions = SEARCH_QUESTIONS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    with scratch_folder(spark, "searches") as scratch:
        sink = vacancies.vacancy_alert_sink(
            SavedSearches(questions, catalog, scratch=scratch)
        )
        backfill(FEED_EVENTS, data_dir, store, sink, batch_count)
    return store.read(vacancies.VACANCY_ALERTS)
