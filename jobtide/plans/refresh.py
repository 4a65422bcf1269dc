"""Entry points for scheduled end-to-end pipeline runs."""

from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobtide.errors import JobtideError
from jobtide.operators.constraints import verify_store
from jobtide.operators.monitoring import QualityObserver, staged_quality_report
from jobtide.plans.backlog import Backlog
from jobtide.plans.batches import PAGES, store_pages, ingest_backlog
from jobtide.plans.log_checks import count_by_file
from jobtide.plans.quality import INGESTION_TABLES, STORE_CHECKS
from jobtide.plans.warehouse import (
    FACT_TABLE,
    STAGED_TABLE,
    WAREHOUSE_CHECKS,
    write_warehouse,
)
from jobtide.plans.warehouse_refresh import needs_rebuild, update_warehouse
from jobtide.sources.store import Snapshot, TableStore, Transaction
from jobtide.sources.tables import CURRENT_ADS, FEED_PAGES, SKILL_CATALOG
from jobtide.sources.tally import ObservedMetrics

PIPELINE_RUNS = "pipeline_runs"
AD_QUALITY = "ad_quality"

_COMPLETED_STAGES_KEY = "refresh: stages done"

_INGEST_COUNTS = (
    "pages_failed",
    "records_received",
    "records_failed",
    "records_inserted",
    "records_duplicate",
    "ads_created",
    "ads_updated",
)
_RUN_COUNTS = (
    *_INGEST_COUNTS,
    "fact_rows",
    "open_ads",
    "employer_rows",
    "location_rows",
    "ad_skill_rows",
    "violation_count",
)

_COUNTED_TABLES = {
    "fact_rows": FACT_TABLE,
    "employer_rows": "dim_employers",
    "location_rows": "dim_locations",
    "ad_skill_rows": "ad_skills",
}

# A stage writes its tables and returns its metrics.
_Stage = Callable[[Transaction, str], dict[str, int]]

_RUN_RECORD_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "started_at": pa.timestamp("us", "UTC"),
        "completed_at": pa.timestamp("us", "UTC"),
        "run_status": pa.string(),
        "error_message": pa.string(),
        **dict.fromkeys(_RUN_COUNTS, pa.int64()),
    }
)


def scheduled_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed pages, rebuild the warehouse, validate the store, and return the run metrics.

    Each stage commits separately, and a failure skips the remaining stages. The run's row in
    ``pipeline_runs`` is upserted with every stage, so even a killed run records its progress. Only
    new files are ingested. If there are none, a retry resumes after the failed run's committed
    stages and reuses their metrics. The checks cover the whole log but parse only unchecked
    events. Violations do not fail the run. Null rates and stale ad counts are collected during
    staging and written to ``ad_quality``.
    """
    store = TableStore(spark, output_dir).starting_from(data_dir, *INGESTION_TABLES)
    return _run_stages(store, data_dir, _rebuild_warehouse)


def scheduled_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Produce the result of :func:`scheduled_refresh` incrementally, staging only changed ads.

    The warehouse is fully rebuilt first if it is missing or used a different skill catalogue.
    """
    store = TableStore(spark, output_dir).starting_from(data_dir, *INGESTION_TABLES)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    if needs_rebuild(store.snapshot(), catalog):
        with store.transaction() as tables:
            write_warehouse(tables, tables.read(CURRENT_ADS.name), catalog)
            # After a rebuild, only the ingest stage of a failed run is still valid.
            if tables.position.get(_COMPLETED_STAGES_KEY) == 2:
                tables.position[_COMPLETED_STAGES_KEY] = 1
    return _run_stages(store, data_dir, _update_warehouse)


def _run_stages(store: TableStore, data_dir: str, warehouse_stage: _Stage) -> DataFrame:
    stages = {"ingest": _ingest, "warehouse": warehouse_stage, "quality": _check_store}
    completed_count, metrics = _get_committed_stages(
        store.snapshot(), data_dir, len(stages)
    )
    run = {"run_id": uuid4().hex, "started_at": datetime.now(UTC), **metrics}
    for stage_number, (name, stage) in list(enumerate(stages.items(), start=1))[
        completed_count:
    ]:
        try:
            with store.transaction() as tables:
                metrics = stage(tables, data_dir)
                tables.position[_COMPLETED_STAGES_KEY] = stage_number
                status = "succeeded" if stage_number == len(stages) else "running"
                record = _record_run(tables, run | metrics, status)
        except Exception as error:
            with store.transaction() as tables:
                _record_run(
                    tables,
                    run | {"error_message": _format_stage_error(name, error)},
                    "failed",
                )
            raise
        run |= metrics
    return record.selectExpr(*_RUN_COUNTS)


def _get_committed_stages(
    tables: Snapshot, data_dir: str, stage_count: int
) -> tuple[int, dict]:
    """Return the number of reusable stages from an unfinished run, and their metrics."""
    completed_count = tables.position.get(_COMPLETED_STAGES_KEY, 0)
    if completed_count in (0, stage_count) or Backlog.of_table(
        tables, FEED_PAGES, data_dir, PAGES
    ):
        return 0, {}
    sorted_runs = tables.read(PIPELINE_RUNS).orderBy("started_at", ascending=False)
    return completed_count, sorted_runs.select(*_RUN_COUNTS).first().asDict()


def _ingest(tables: Transaction, data_dir: str) -> dict[str, int]:
    result = ingest_backlog(
        tables, Backlog.of_table(tables, FEED_PAGES, data_dir, PAGES), store_pages
    )
    return {name: result.counts[name] if result else 0 for name in _INGEST_COUNTS}


def _rebuild_warehouse(tables: Transaction, data_dir: str) -> dict[str, int]:
    current = tables.read(CURRENT_ADS.name)
    catalog = SKILL_CATALOG.read(tables.spark, data_dir)
    quality_observer = QualityObserver(current)
    open_ad_count = write_warehouse(tables, current, catalog, quality_observer)
    tables.replace(AD_QUALITY, quality_observer.report())
    row_counts = {
        metric: tables.rows_written(name) for metric, name in _COUNTED_TABLES.items()
    }
    return {"open_ads": open_ad_count, **row_counts}


def _update_warehouse(tables: Transaction, data_dir: str) -> dict[str, int]:
    update_warehouse(tables)
    staged = tables.read(STAGED_TABLE)
    quality_report = tables.replace(AD_QUALITY, staged_quality_report(staged, staged))
    open_ad_count = quality_report.where("check_name = 'stale'").first().checked_count
    row_counts = dict(
        tables.read(WAREHOUSE_CHECKS).select("table_name", "row_count").collect()
    )
    return {
        "open_ads": open_ad_count,
        **{metric: row_counts[name] for metric, name in _COUNTED_TABLES.items()},
    }


def _check_store(tables: Transaction, data_dir: str) -> dict[str, int]:
    ingestion_dfs = (tables.read(table.name) for table in INGESTION_TABLES)
    checks = verify_store(*ingestion_dfs, log_faults=count_by_file(tables))
    metrics = ObservedMetrics(violation_count="sum(violation_count)")
    tables.replace(STORE_CHECKS, metrics.of(checks))
    return metrics.values


def _format_stage_error(stage: str, error: Exception) -> str:
    """Format a stage error. Third-party errors show only their type, as they may leak data or credentials."""
    detail = str(error) if isinstance(error, JobtideError) else type(error).__name__
    return f"The {stage} stage failed: {detail}"


def _record_run(tables: Transaction, run: dict, status: str) -> DataFrame:
    status_fields = {
        "run_status": status,
        "completed_at": None if status == "running" else datetime.now(UTC),
    }
    record = tables.spark.createDataFrame(
        pa.Table.from_pylist([run | status_fields], _RUN_RECORD_SCHEMA)
    )
    return tables.upsert(PIPELINE_RUNS, record, ["run_id"])
