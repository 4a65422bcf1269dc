"""Validation of unique, not-null, check and foreign key constraints, which files cannot enforce.

Results identify rows by key and never include payload content.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from jobtide.errors import RejectedInputError
from jobtide.functions import strict_json as J
from jobtide.functions.expressions import all_matches, any_of, literal, aliased_columns
from jobtide.functions.times import is_older_than
from jobtide.operators.joins import with_global_aggregates
from jobtide.operators.payloads import PRIVATE_KEYS
from jobtide.session import run_concurrently
from jobtide.sources.tables import CURRENT_ADS, FEED_EVENTS, FEED_PROGRESS, Table
from jobtide.sources.tally import ObservedMetrics

# Each rule is a predicate that is true for rows that violate it.
_PAYLOAD_RULES = {
    "payload_not_object": "NOT _payload.kind <=> 'object'",
    "contact_list_present": "_payload.is_private",
}
_EVENT_RULES = {
    "blank_source_event_id": "trim(source_event_id) = ''",
    "blank_source_job_id": "trim(source_job_id) = ''",
    "blank_payload_hash": "trim(payload_hash) = ''",
    **_PAYLOAD_RULES,
    "contact_data_not_removed": "NOT contact_data_removed",
}
_CURRENT_ROW_RULES = {
    "blank_source_job_id": "trim(source_job_id) = ''",
    "blank_source_status": "trim(source_status) = ''",
    "seen_order": "last_seen_at < first_seen_at",
    **_PAYLOAD_RULES,
}
_CURRENT_RULES = {**_CURRENT_ROW_RULES, "event_not_owned": "_is_owned IS NULL"}
_PROGRESS_RULES = {"blank_feed_name": "trim(feed_name) = ''"}

EVENT_RULES_DIGEST = sha256(
    repr((_EVENT_RULES, FEED_EVENTS.required, sorted(PRIVATE_KEYS))).encode()
).hexdigest()

_EVENT_FOREIGN_KEY = ["source_job_id", "latest_event_id"]


def check_events(log: DataFrame) -> DataFrame:
    """Return one row per event and violated check constraint."""
    return _find_violations(
        _with_payload_shape(log, "payload"), "event_id", _EVENT_RULES
    )


def check_current(current: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per current ad and violated constraint, including the foreign key to the log."""
    return _find_violations(
        _prepare_current_for_checks(current, log), "source_job_id", _CURRENT_RULES
    )


def check_progress(progress: DataFrame) -> DataFrame:
    """Return one row per cursor and violated check constraint."""
    return _find_violations(progress, "feed_name", _PROGRESS_RULES)


def check_ownership(current: DataFrame, log: DataFrame) -> DataFrame:
    """Return the current rows that reference a missing event or another ad's event."""
    return current.select(*_EVENT_FOREIGN_KEY).join(
        _select_event_keys(log), _EVENT_FOREIGN_KEY, "left_anti"
    )


def check_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their row counts. Keys containing a null are ignored."""
    counts = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return counts.where("row_count > 1")


def check_deletions(events: DataFrame, current: DataFrame) -> DataFrame:
    """Add a ``verdict`` to events proposed for deletion: ``blocked`` if their ad references them."""
    references = current.selectExpr(
        "latest_event_id AS event_id", "source_job_id", "true AS in_use"
    )
    return events.join(references, ["event_id", "source_job_id"], "left").select(
        *events.columns, *aliased_columns(verdict="IF(in_use, 'blocked', 'deletable')")
    )


def get_expired_events(log: DataFrame, retention_days: int) -> DataFrame:
    """Return the events ingested more than ``retention_days`` before the latest event."""
    return (
        with_global_aggregates(log, log, newest="max(ingested_at)")
        .where(is_older_than("ingested_at", retention_days, "newest"))
        .select("event_id", "source_job_id", "ingested_at")
    )


def count_violations(
    rows: DataFrame,
    table_name: str,
    rules: Mapping[str, str],
    counted: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per rule with its violation count, including rules with no violations.

    ``rules`` are row-level predicates, evaluated in a single scan. ``counted`` holds precomputed
    results for cross-row rules, each a DataFrame whose ``row_count`` sums to the violation count.
    """
    return _build_violation_report(
        rows.agg(*aliased_columns(**_build_rule_aggregates(rules))),
        table_name,
        list(rules),
        counted,
    )


class ViolationObserver:
    """Like :func:`count_violations`, but observes rows written through :meth:`of` to avoid a scan."""

    def __init__(self, table_name: str, rules: Mapping[str, str]):
        self._table_name = table_name
        self._rules = list(rules)
        self._tally = ObservedMetrics(**_build_rule_aggregates(rules))

    def of(self, rows: DataFrame) -> DataFrame:
        """Attach the violation metrics. Write the returned DataFrame instead of ``rows``."""
        return self._tally.of(rows)

    def report(
        self, spark: SparkSession, counted: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return one row per rule, including those in ``counted``. Call this after the write."""
        count_cols = aliased_columns(
            **{name: f"{count}L" for name, count in self._tally.values.items()}
        )
        rule_counts = spark.range(1, numPartitions=1).select(*count_cols)
        return _build_violation_report(
            rule_counts, self._table_name, self._rules, counted
        )


def _build_rule_aggregates(rules: Mapping[str, str]) -> dict[str, str]:
    return {"row_count": "count(*)"} | {
        name: f"count_if({predicate})" for name, predicate in rules.items()
    }


def _build_violation_report(
    rule_counts: DataFrame,
    table_name: str,
    rules: list[str],
    counted: Mapping[str, DataFrame],
) -> DataFrame:
    counts = ", ".join(
        f"{literal(name)}, coalesce({name}, 0)" for name in (*rules, *counted)
    )
    totals = {
        name: table.selectExpr("sum(row_count)").scalar()
        for name, table in counted.items()
    }
    return (
        rule_counts.withColumns(totals)
        .selectExpr(
            "row_count", f"explode(map({counts})) AS (rule_name, violation_count)"
        )
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            "rule_name",
            "row_count",
            "violation_count",
            "violation_count = 0 AS passed",
        )
    )


def has_null(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if any of ``columns`` is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def _with_not_null_rule(table: Table, rules: Mapping[str, str]) -> dict[str, str]:
    return {"null_required": has_null(table.required), **rules}


def check_references(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` missing from ``parent``, with their row counts."""
    counts = (
        rows.dropna(subset=key).groupBy(key).agg(*aliased_columns(row_count="count(*)"))
    )
    # Force a sort-merge join: estimates from compressed file sizes make a large parent's key look small.
    return counts.join(parent.hint("merge"), key, "left_anti")


def verify_table(
    rows: DataFrame,
    table: Table,
    rules: Mapping[str, str] | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Count violations of a table's declared not-null and unique constraints, and of extra ``rules``.

    If the rules need additional columns, pass the same rows with those columns added as ``facts``.
    """
    return count_violations(
        rows if facts is None else facts,
        table.name,
        _with_not_null_rule(table, rules or {}),
        {"duplicate_key": _count_duplicate_keys(rows, table.unique)},
    )


def verify_progress(progress: DataFrame) -> DataFrame:
    """Count the violations of every rule of the progress table."""
    return verify_table(progress, FEED_PROGRESS, _PROGRESS_RULES)


def count_event_faults(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and the violations of each row-level rule per group of events."""
    counts = aliased_columns(
        **_build_rule_aggregates(_with_not_null_rule(FEED_EVENTS, _EVENT_RULES))
    )
    return _with_payload_shape(events, "payload").groupBy(*by).agg(*counts)


def verify_log(log: DataFrame, rule_counts: DataFrame | None = None) -> DataFrame:
    """Count the violations of every rule of the log.

    Given ``rule_counts`` for all events, as from :func:`count_event_faults`, only keys are read.
    """
    rules = list(_with_not_null_rule(FEED_EVENTS, _EVENT_RULES))
    rule_counts = count_event_faults(log, []) if rule_counts is None else rule_counts
    totals = rule_counts.agg(
        *aliased_columns(**{n: f"coalesce(sum({n}), 0)" for n in ("row_count", *rules)})
    )
    counted = {"duplicate_key": _count_duplicate_keys(log, FEED_EVENTS.unique)}
    return _build_violation_report(totals, FEED_EVENTS.name, rules, counted)


def verify_store(
    log: DataFrame,
    current: DataFrame,
    progress: DataFrame,
    log_faults: DataFrame | None = None,
) -> DataFrame:
    """Count the violations of every rule of the three ingestion tables; see :func:`verify_log`."""
    return (
        verify_log(log, log_faults)
        .union(
            verify_table(
                current,
                CURRENT_ADS,
                _CURRENT_RULES,
                _prepare_current_for_checks(current, log),
            )
        )
        .union(verify_progress(progress))
    )


def verify_while_writing(
    log: DataFrame,
    current: DataFrame,
    progress: DataFrame,
    write: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Run the :func:`verify_store` checks while writing the tables.

    ``write`` stores a table by name and returns a scan of it. Row-level violations are counted
    during the write, so only key columns are read afterwards.
    """

    def write_observed(
        table: Table, rows: DataFrame, rules: Mapping[str, str], payload: str | None
    ) -> tuple:
        observer = ViolationObserver(table.name, _with_not_null_rule(table, rules))
        prepared = (
            rows.withColumn("_payload", _parse_payload_shape(payload))
            if payload
            else rows
        )
        return (
            table,
            write(table.name, observer.of(prepared).drop("_payload")),
            observer,
        )

    write_results = run_concurrently(
        log.sparkSession,
        partial(write_observed, FEED_EVENTS, log, _EVENT_RULES, "payload"),
        partial(
            write_observed, CURRENT_ADS, current, _CURRENT_ROW_RULES, "current_payload"
        ),
        partial(write_observed, FEED_PROGRESS, progress, _PROGRESS_RULES, None),
    )

    def build_report(
        table: Table, rows: DataFrame, observer: ViolationObserver
    ) -> DataFrame:
        counted = {"duplicate_key": _count_duplicate_keys(rows, table.unique)}
        if table is CURRENT_ADS:
            orphaned_ads = check_ownership(rows, write_results[0][1])
            counted = {
                "event_not_owned": orphaned_ads.selectExpr("1L AS row_count"),
                **counted,
            }
        return observer.report(rows.sparkSession, counted)

    return reduce(DataFrame.union, (build_report(*result) for result in write_results))


def require_passed(checks: DataFrame) -> None:
    """Raise :class:`RejectedInputError` if any check in a violation report failed."""
    failed = checks.where("NOT passed")
    counts = dict(
        failed.selectExpr("table_name || '.' || rule_name", "violation_count").collect()
    )
    if counts:
        raise RejectedInputError(counts)


def _count_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows with a duplicate in any of ``keys``, each only under its first duplicated key."""
    first_key, *other_keys = keys
    duplicates = check_unique(rows, [first_key])
    counts = duplicates.select("row_count")
    remaining = rows.select(*keys).join(duplicates, first_key, "left_anti")
    for key in other_keys:
        duplicates = check_unique(rows, [key])
        counts = counts.union(
            remaining.join(duplicates, key, "left_semi").selectExpr("count(*)")
        )
        remaining = remaining.join(duplicates, key, "left_anti")
    return counts


def _find_violations(rows: DataFrame, key: str, rules: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(key, f"explode({all_matches(rules)}) AS rule_name")


def _parse_payload_shape(payload: str) -> Column:
    return J.read_json(
        payload, J.record(kind=J.kind(), is_private=J.has_any_key(PRIVATE_KEYS))
    )


def _with_payload_shape(rows: DataFrame, payload: str) -> DataFrame:
    """Replace the payload with its shape and a null marker, so joins do not shuffle its content."""
    return rows.withColumns(
        {
            "_payload": _parse_payload_shape(payload),
            payload: expr(f"nvl2({payload}, true, NULL)"),
        }
    )


def _select_event_keys(log: DataFrame) -> DataFrame:
    return log.selectExpr("source_job_id", "event_id AS latest_event_id")


def _prepare_current_for_checks(current: DataFrame, log: DataFrame) -> DataFrame:
    # The log's key is also being validated and may not be unique, so deduplicate to avoid join fan-out.
    event_keys = _select_event_keys(log).distinct().withColumn("_is_owned", lit(True))
    return _with_payload_shape(current, "current_payload").join(
        event_keys, _EVENT_FOREIGN_KEY, "left"
    )
