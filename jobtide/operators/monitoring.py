"""Pipeline health and data quality metrics: runs, polls, freshness and null rates."""

import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.functions.expressions import literal, string_literals, aliased_columns
from jobtide.functions.numbers import percentage
from jobtide.functions.times import (
    is_older_than,
    micros_between,
    seconds_between,
    utc_date,
)
from jobtide.operators.joins import with_global_aggregates
from jobtide.operators.pages import IS_SUCCESS
from jobtide.operators.running import OrderedGroups, running_sum
from jobtide.operators.staging import with_ad_fields
from jobtide.sources.scratch import materialize
from jobtide.sources.tally import ObservedMetrics

EXPECTED_STATUSES = ("ACTIVE", "INACTIVE")
EXPECTED_SECTORS = ("Private", "Public")
EXPECTED_FIELDS = (
    "title",
    "description",
    "employer_name",
    "publication_date",
    "expiry_date",
)
STALE_DAYS = 30

# Aggregate expressions over deliveries that have been assigned an outcome.
DELIVERY_COUNTS = {
    "records_received": "count(*)",
    "records_inserted": "count_if(outcome = 'inserted')",
    "records_duplicate": "count_if(outcome = 'duplicate')",
    "records_failed": "count(reject_reason)",
    "ads_created": "count_if(operation = 'created')",
    "ads_updated": "count_if(operation = 'updated')",
    "ads_deactivated": "count_if(operation = 'updated' AND kept.source_status = 'INACTIVE')",
}

# The relative rank error of a percentile is at most about 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def run_metrics(runs: DataFrame, delivery_outcomes: DataFrame) -> DataFrame:
    """Return each run's duration and delivery outcome counts (zero if it had no deliveries)."""
    counts = delivery_outcomes.groupBy("run_id").agg(
        *aliased_columns(**DELIVERY_COUNTS)
    )
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        "run_status",
        *aliased_columns(
            duration_seconds=seconds_between("started_at", "completed_at"),
            **{name: f"coalesce({name}, 0)" for name in DELIVERY_COUNTS},
        ),
    )


def run_reliability_by_day(runs: DataFrame) -> DataFrame:
    """Aggregate run successes, failures and durations by UTC start date.

    The failure percentage covers only succeeded and failed runs; durations cover completed runs.
    """
    duration_micros = micros_between("started_at", "completed_at")
    return (
        runs.groupBy(*aliased_columns(run_date=utc_date("started_at")))
        .agg(
            *aliased_columns(
                run_count="count(*)",
                succeeded="count_if(run_status = 'succeeded')",
                failed="count_if(run_status = 'failed')",
                average_seconds=f"avg({duration_micros}) / 1e6",
                longest_seconds=f"max({duration_micros}) / 1e6",
            )
        )
        .select(
            "*",
            *aliased_columns(
                failed_percentage=percentage("failed", "succeeded + failed")
            ),
        )
    )


def feed_poll_health(validated_pages: DataFrame) -> DataFrame:
    """Report each feed's poll outcomes, last status, and current and longest failure streaks."""
    polls = materialize(
        validated_pages.select(
            "feed_name", "page_seq", "fetched_at", "status_code", "outcome"
        )
    )
    # Gaps and islands: each stretch groups a success with the consecutive failures after it.
    streaks = (
        OrderedGroups.of(
            polls.distinct(), ["feed_name"], ["page_seq"], sample_from=polls
        )
        .with_running(stretch=running_sum(f"IF({IS_SUCCESS}, 1L, 0L)"))
        .to_frame()
        .groupBy("feed_name", "stretch")
        .agg(
            *aliased_columns(
                accepted="count_if(outcome = 'accepted')",
                not_modified="count_if(outcome = 'not_modified')",
                failed=f"count_if(NOT {IS_SUCCESS})",
                denied="count_if(outcome = 'authentication_error')",
                first_poll_at="min(fetched_at)",
                last_poll_at="max(fetched_at)",
                status_code="max_by(status_code, page_seq)",
            )
        )
    )
    return streaks.groupBy("feed_name").agg(
        *aliased_columns(
            accepted_count="sum(accepted)",
            not_modified_count="sum(not_modified)",
            failed_count="sum(failed)",
            authentication_errors="sum(denied)",
            first_poll_at="min(first_poll_at)",
            last_poll_at="max(last_poll_at)",
            last_status_code="max_by(status_code, stretch)",
            consecutive_failures="max_by(failed, stretch)",
            longest_failure_streak="max(failed)",
        )
    )


def approx_ingest_lag(log: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from source update to ingestion, per UTC ingest date."""
    return (
        log.select(
            *aliased_columns(
                ingest_date=utc_date("ingested_at"),
                delay=seconds_between("source_updated_at", "ingested_at"),
            )
        )
        .groupBy("ingest_date")
        .agg(
            *aliased_columns(
                event_count="count(*)",
                untimed_count="count_if(delay IS NULL)",
                delays=f"percentile_approx(delay, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})",
                max_seconds="max(delay)",
            )
        )
        .selectExpr(
            "ingest_date",
            "event_count",
            "untimed_count",
            "delays[0] AS p50_seconds",
            "delays[1] AS p90_seconds",
            "delays[2] AS p99_seconds",
            "max_seconds",
        )
    )


def ad_quality_report(current: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Check all ads for unexpected values, and open ads for missing or stale data.

    The reference time is the latest ``last_seen_at``, so the report depends only on the data.
    """
    return staged_quality_report(
        with_ad_fields(current, "sector", *EXPECTED_FIELDS), current, stale_days
    )


def staged_quality_report(
    ads: DataFrame, current: DataFrame, stale_days: int = STALE_DAYS
) -> DataFrame:
    """Compute :func:`ad_quality_report` for ``ads`` already staged from ``current``."""
    result_structs = ", ".join(
        f"struct({literal(name)} AS check_name, {checked} AS checked_count, {failed} AS failed_count)"
        for name, (checked, failed) in _build_quality_aggregates(stale_days).items()
    )
    totals = _with_reference_time(ads, current).selectExpr(
        f"array({result_structs}) AS results"
    )
    return _with_failed_percentage(totals.selectExpr("inline(results)"))


class QualityObserver:
    """Collects :func:`staged_quality_report` metrics during a write, avoiding a separate scan."""

    def __init__(self, current: DataFrame, stale_days: int = STALE_DAYS):
        self._current = current
        self._checks = _build_quality_aggregates(stale_days)
        self._tally = ObservedMetrics(
            **{
                f"checked_{name}": checked
                for name, (checked, _) in self._checks.items()
            },
            **{f"failed_{name}": failed for name, (_, failed) in self._checks.items()},
        )

    def of(self, ads: DataFrame) -> DataFrame:
        """Return the same rows with observed metrics attached. Write these instead of ``ads``."""
        return self._tally.of(_with_reference_time(ads, self._current)).drop("now")

    def report(self) -> DataFrame:
        """Return the quality report. Call only after the write has completed."""
        counts = {
            f"{metric}_count": [
                self._tally[f"{metric}_{name}"] for name in self._checks
            ]
            for metric in ("checked", "failed")
        }
        table = pa.table({"check_name": list(self._checks), **counts})
        return _with_failed_percentage(
            self._current.sparkSession.createDataFrame(table).coalesce(1)
        )


def _build_quality_aggregates(stale_days: int) -> dict[str, tuple[str, str]]:
    """Map each check name to aggregate expressions for its checked and failed counts."""
    all_ad_checks = {
        "unexpected_status": f"source_status NOT IN ({string_literals(EXPECTED_STATUSES)})",
        "unexpected_sector": f"sector NOT IN ({string_literals(EXPECTED_SECTORS)})",
        "expiry_before_publication": "expiry_date < publication_date",
    }
    open_ad_checks = {
        **{f"missing_{field}": f"{field} IS NULL" for field in EXPECTED_FIELDS},
        "expired_but_open": f"expiry_date < {utc_date('now')}",
        "stale": is_older_than("last_seen_at", stale_days, "now"),
    }
    checks_by_scope = {"true": all_ad_checks, "active_status": open_ad_checks}
    return {
        name: (f"count_if({in_scope})", f"count_if({in_scope} AND {failure_condition})")
        for in_scope, checks in checks_by_scope.items()
        for name, failure_condition in checks.items()
    }


def _with_reference_time(ads: DataFrame, current: DataFrame) -> DataFrame:
    return with_global_aggregates(ads, current, now="max(last_seen_at)")


def _with_failed_percentage(counts: DataFrame) -> DataFrame:
    return counts.select(
        "*",
        *aliased_columns(failed_percentage=percentage("failed_count", "checked_count")),
    )
