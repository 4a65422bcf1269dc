"""Incremental ingestion that resumes from the processed file list or from feed progress."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from jobtide.errors import RejectedInputError
from jobtide.functions.expressions import aliased_columns
from jobtide.functions.times import utc_date
from jobtide.operators.joins import broadcast_slices
from jobtide.operators.monitoring import DELIVERY_COUNTS
from jobtide.operators.pages import extract_responses, split_pages
from jobtide.plans import batches
from jobtide.plans.backlog import Backlog
from jobtide.plans.quality import INGESTION_TABLES
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import FEED_PAGES, FEED_PROGRESS

FEED_RUNS = "feed_runs"
LANDING_RUNS = "landing_runs"
LANDING_RUN_FEEDS = "landing_run_feeds"

_IS_DUE = "coalesce(fetched_at > last_successful_poll_at, true)"
_FETCH_MONTH = f"trunc({utc_date('fetched_at')}, 'month')"
_RECORD_COUNTS = (
    "records_failed",
    "records_inserted",
    "records_duplicate",
    "ads_created",
    "ads_updated",
)


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest unprocessed response files, including late arrivals, and return counts per feed."""
    store = TableStore(spark, output_dir).starting_from(data_dir, *INGESTION_TABLES)
    return landing_run(store, FEED_PAGES.path(data_dir), strict)


def landing_run(
    store: TableStore, landing: str, strict: bool = False, file_format: str = "parquet"
) -> DataFrame:
    """Ingest new files using only the landing path and the store. Return one row per feed seen.

    Previously processed responses are counted as repeated and have no effect. Late responses are
    stored but never rewind a cursor. Run totals are appended to ``landing_runs`` and per-feed rows
    to ``landing_run_feeds``, in the same commit as the data and the processed file names.
    """
    with store.transaction() as tables, scratch_folder(store.spark, "run") as scratch:
        backlog = Backlog(tables, FEED_PAGES, landing, batches.PAGES, file_format)
        staged, new = batches.PROCESSED_PAGES.set_aside(
            tables, split_pages(backlog.read()), scratch
        )
        stored = batches.store_split_pages(tables, new, scratch, strict)
        page_metadata = (
            extract_responses(staged)
            .withColumn("is_due", lit(False))
            .union(extract_responses(new).withColumn("is_due", lit(True)))
            .groupBy("page_seq", "feed_name")
            .agg(*aliased_columns(is_due="bool_or(is_due)"))
        )
        feed_counts = _count_by_feed(
            page_metadata, stored, tables.read(FEED_PROGRESS.name), "pages_repeated"
        )
        tables.position[LANDING_RUNS] = tables.position.get(LANDING_RUNS, 0) + 1
        run_number = lit(tables.position[LANDING_RUNS]).alias("run_number")
        totals = {
            name: f"{n}L"
            for name, n in {"files_taken": len(backlog), **stored.counts}.items()
        }
        run_summary = store.spark.range(1).select(
            run_number, *aliased_columns(completed_at="now()", **totals)
        )
        return run_concurrently(
            store.spark,
            lambda: tables.append(
                LANDING_RUN_FEEDS, feed_counts.select(run_number, "*")
            ),
            lambda: tables.append(LANDING_RUNS, run_summary),
            lambda: backlog.mark_taken(tables),
        )[0]


def ingest_new_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest pages fetched after each feed's last successful poll, and return counts per feed."""
    store = TableStore(spark, output_dir).starting_from(data_dir, *INGESTION_TABLES)
    return resume_run(store, FEED_PAGES.read(spark, data_dir), strict).drop("run_no")


def resume_from_feed_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a backlog in one run per UTC month to simulate incremental arrival."""
    store = TableStore(spark, output_dir).starting_from(data_dir, *INGESTION_TABLES)
    responses = FEED_PAGES.read(spark, data_dir)

    def ingest_month(month: date | None) -> DataFrame:
        run_month = lit(month).cast("date").alias("run_month")
        available_responses = responses.where(
            ~(expr(_FETCH_MONTH) > run_month).eqNullSafe(True)
        )
        return (
            resume_run(store, available_responses).select(run_month, "*").drop("run_no")
        )

    months = responses.selectExpr(f"sort_array(collect_set({_FETCH_MONTH}))").first()[0]
    return reduce(DataFrame.union, [ingest_month(month) for month in months or [None]])


def resume_run(
    store: TableStore, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Resume using only the landed responses and the store. Return the run's ``feed_runs`` rows.

    Responses fetched at or before their feed's last successful poll are skipped. Only failures
    after that poll are reprocessed, so reruns are idempotent for events, ads and cursors.
    """
    with store.transaction() as tables, scratch_folder(store.spark, "run") as scratch:
        last_polls = tables.read(FEED_PROGRESS.name).select(
            "feed_name", "last_successful_poll_at"
        )
        envelopes = responses.select("page_seq", "feed_name", "fetched_at").distinct()
        page_metadata = envelopes.join(last_polls, "feed_name", "left").select(
            "*", *aliased_columns(is_due=_IS_DUE)
        )
        page_metadata = materialize(page_metadata, scratch)
        page_rows = _split_due_pages(responses, page_metadata, last_polls, scratch)
        due, new = batches.PROCESSED_PAGES.set_aside(tables, page_rows, scratch)
        stored = batches.store_split_pages(tables, new, scratch, strict, due)
        feed_counts = _count_by_feed(
            page_metadata, stored, tables.read(FEED_PROGRESS.name), "pages_skipped"
        )
        return tables.append(
            FEED_RUNS, feed_counts.withColumn("run_no", lit(tables.version))
        )


def _split_due_pages(
    responses: DataFrame, found: DataFrame, last_polls: DataFrame, scratch: Folder
) -> DataFrame:
    """Parse only due bodies. Broadcast poll times in slices to avoid shuffling contact data."""
    null_count, min_due_seq = found.selectExpr(
        "count_if(page_seq IS NULL OR fetched_at IS NULL)",
        "min(page_seq) FILTER (WHERE is_due)",
    ).first()
    if null_count:
        raise RejectedInputError({"null_required": null_count})
    # Pushing down this lower bound lets the scan skip older files.
    recent_responses = responses.where(col("page_seq") >= lit(min_due_seq))
    slices = [
        split_pages(
            recent_responses.where(in_slice)
            .join(slice_polls, "feed_name", "left")
            .where(_IS_DUE)
        )
        for in_slice, slice_polls in broadcast_slices(last_polls, "feed_name")
    ]
    if len(slices) == 1:
        return slices[0]
    return reduce(
        DataFrame.union, [materialize(page_rows, scratch) for page_rows in slices]
    )


def _count_by_feed(
    found: DataFrame, stored: batches.StoredBatch, progress: DataFrame, skipped_col: str
) -> DataFrame:
    page_rejects = stored.rejects.where("input_kind = 'page'")
    page_counts = {
        skipped_col: "count_if(NOT is_due)",
        "pages_handled": "count_if(is_due)",
        "pages_failed": "count(reason)",
    }
    record_counts = stored.journal.groupBy("feed_name").agg(
        *aliased_columns(**DELIVERY_COUNTS)
    )
    return (
        found.join(
            page_rejects.selectExpr("input_seq AS page_seq", "reason"),
            "page_seq",
            "left",
        )
        .groupBy("feed_name")
        .agg(*aliased_columns(**page_counts))
        .join(record_counts, "feed_name", "left")
        .join(progress, "feed_name", "left")
        .select(
            "feed_name",
            *page_counts,
            *_RECORD_COUNTS,
            "next_url",
            "last_successful_poll_at",
        )
        .fillna(0)
    )
