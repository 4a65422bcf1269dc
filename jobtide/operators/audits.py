"""Audits of event log payloads: integrity, privacy and schema drift."""

import re
from collections import defaultdict
from itertools import repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.functions import strict_json as J
from jobtide.functions.expressions import any_of, first_match, literal, aliased_columns
from jobtide.functions.text import EMAIL_PATTERN, PHONE_PATTERN
from jobtide.functions.times import utc_date
from jobtide.operators.history import group_versions_by_ad
from jobtide.operators.payloads import PRIVATE_KEYS, hash_payloads
from jobtide.operators.running import lag_value
from jobtide.sources.scratch import materialize

_LEAK_KINDS = ("top_level_list", "nested_list", "email", "phone")
_EMAIL = re.compile(EMAIL_PATTERN)
_PHONE = re.compile(PHONE_PATTERN)
_PATH_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\.["})


def audit_payload_hashes(log: DataFrame) -> DataFrame:
    """Return the events whose payload cannot be hashed or no longer matches the stored hash."""
    stored = log.selectExpr("event_id", "payload_hash AS stored_hash", "payload")
    return (
        hash_payloads(stored)
        .where("reject_reason IS NOT NULL OR stored_hash != payload_hash")
        .selectExpr(
            "event_id",
            "coalesce(reject_reason, 'hash_mismatch') AS finding",
            "stored_hash",
            "payload_hash AS computed_hash",
        )
    )


def audit_contact_leaks(log: DataFrame) -> DataFrame:
    """Count the contact lists, email addresses and phone numbers remaining in each payload.

    The task that reads a payload emits only counts, never the contact data.
    """
    # Prefilter on the raw text, where any leak is visible unless printable ASCII is Unicode-escaped.
    leak_markers = [*PRIVATE_KEYS, "@"]
    may_leak = any_of(
        [
            *(f"contains(payload, {literal(marker)})" for marker in leak_markers),
            r"contains(payload, r'\u00') AND payload RLIKE r'\\u00[2-7]'",
            f"payload RLIKE r'{PHONE_PATTERN}'",
        ]
    )
    leak_counts = J.Field(_count_leaks, pa.map_(pa.string(), pa.int32()))
    return (
        log.where(may_leak)
        .select(
            "event_id",
            "source_job_id",
            J.read_json("payload", leak_counts).alias("leaks"),
        )
        .selectExpr("*", "explode(leaks) AS (leak_kind, hit_count)")
        .select("event_id", "leak_kind", "source_job_id", "hit_count")
    )


def payload_schema_drift(log: DataFrame) -> DataFrame:
    """Report the top-level keys that were added, removed or changed type in each ingestion month.

    Each month is compared with the most recent earlier month that has a valid payload.
    """
    types_by_key = J.members(J.kind())
    return _detect_schema_drift(
        log,
        types_by_key,
        "transform_values(found, (key, kind) -> array(kind))",
        "payload_key",
    )


def nested_schema_drift(log: DataFrame) -> DataFrame:
    """Report drift like :func:`payload_schema_drift` for each nested ``payload_path``, at any depth.

    Keys are joined by dots and ``[]`` denotes any array element, as in ``workLocations[].city``. A
    backslash, dot or ``[`` inside a key is escaped with a backslash. An event is counted once per
    path, regardless of how many elements contain it.
    """
    types_by_path = J.Field(
        _infer_nested_types, pa.map_(pa.string(), pa.list_(pa.string()))
    )
    return _detect_schema_drift(log, types_by_path, "found", "payload_path")


def _detect_schema_drift(
    log: DataFrame, type_reader: J.Field, types_expr: str, field_col: str
) -> DataFrame:
    """Compare monthly schemas, using ``type_reader`` and ``types_expr`` to get each field's JSON types."""
    # A payload with no fields yields a null field, which keeps its month in the calendar.
    field_counts = materialize(
        log.select(
            *aliased_columns(month_start=f"trunc({utc_date('ingested_at')}, 'month')"),
            J.read_json("payload", type_reader).alias("found"),
        )
        .where("found IS NOT NULL")
        .selectExpr(
            "month_start", f"explode_outer({types_expr}) AS ({field_col}, kinds)"
        )
        .groupBy("month_start", field_col, "kinds")
        .agg(*aliased_columns(events="count(*)"))
    )
    calendar = (
        field_counts.selectExpr("sort_array(collect_set(month_start)) AS months")
        .selectExpr("months", "posexplode(months) AS (position, month_start)")
        .selectExpr("month_start", "get(months, position - 1) AS month_before")
        .selectExpr("*", "explode(array(month_start, month_before)) AS seen_in")
    )

    def collect_types(month_col: str) -> str:
        json_types = f"flatten(collect_set(kinds) FILTER (WHERE seen_in = {month_col}))"
        return f"array_join(sort_array(array_except({json_types}, array('null'))), ',')"

    drift_rules = {
        "baseline": "month_before IS NULL",
        "vanished": "count_if(seen_in = month_start) = 0",
        "appeared": "count_if(seen_in = month_before) = 0",
        "type_changed": f"{collect_types('month_start')} != {collect_types('month_before')}",
    }
    return (
        field_counts.dropna(subset=field_col)
        .withColumnRenamed("month_start", "seen_in")
        .join(calendar, "seen_in")
        .select(
            "*", *aliased_columns(own_events="IF(seen_in = month_start, events, 0)")
        )
        .groupBy("month_start", field_col, "month_before")
        .agg(
            *aliased_columns(
                event_count="sum(own_events)",
                null_count="sum(IF(array_contains(kinds, 'null'), own_events, 0))",
                value_types=collect_types("month_start"),
                drift=first_match(drift_rules, otherwise="'same'"),
            )
        )
        .drop("month_before")
    )


def payload_field_changes(log: DataFrame) -> DataFrame:
    """Count how often each top-level key is added, removed or changed between consecutive versions.

    Values are compared by a 64-bit hash of their canonical text to avoid shuffling payloads.
    """
    metadata_cols = ("source_job_id", "event_id", "source_status", "source_updated_at")
    digest = "transform(map_entries(fields), field -> xxhash64(field.value) || ' ' || field.key)"
    fields = J.read_json("payload", J.members(J.canonical_text()))
    digests = materialize(
        log.withColumn("fields", fields).select(
            *metadata_cols, *aliased_columns(later=digest)
        )
    )

    def diff_keys(left: str, right: str) -> str:
        return f"transform(array_except({left}, {right}), d -> substr(d, instr(d, ' ') + 1))"

    changes = {
        "added_count": "array_except(new_keys, old_keys)",
        "removed_count": "array_except(old_keys, new_keys)",
        "changed_count": "array_intersect(old_keys, new_keys)",
    }
    keys_by_change = ", ".join(f"'{name}', {keys}" for name, keys in changes.items())
    return (
        group_versions_by_ad(digests)
        .with_running(earlier=lag_value("later"))
        .to_frame()
        .selectExpr(
            "source_job_id",
            f"{diff_keys('earlier', 'later')} AS old_keys",
            f"{diff_keys('later', 'earlier')} AS new_keys",
        )
        .selectExpr(
            "source_job_id", f"explode(map({keys_by_change})) AS (change, keys)"
        )
        .selectExpr("source_job_id", "change", "explode(keys) AS payload_key")
        .groupBy("payload_key")
        .agg(
            *aliased_columns(
                **{name: f"count_if(change = '{name}')" for name in changes},
                ad_count="count(DISTINCT source_job_id)",
            )
        )
    )


def _infer_nested_types(document: Any) -> list[tuple[str, list[str]]] | None:
    if type(document) is not dict:
        return None
    types_by_path = defaultdict(set)
    stack = [(key.translate(_PATH_ESCAPES), value) for key, value in document.items()]
    while stack:
        path, value = stack.pop()
        if type(value) is dict:
            children = [
                (f"{path}.{k.translate(_PATH_ESCAPES)}", v) for k, v in value.items()
            ]
        elif type(value) is list:
            children = list(zip(repeat(f"{path}[]"), value))
        else:
            continue
        for child_path, child in children:
            types_by_path[child_path].add(J.JSON_TYPE_NAMES[type(child)])
        stack += children
    return [(path, sorted(json_types)) for path, json_types in types_by_path.items()]


def _count_leaks(document: Any) -> list[tuple[str, int]]:
    if type(document) is not dict:
        return []
    leak_counts = dict.fromkeys(_LEAK_KINDS, 0)
    stack = [document]
    while stack:
        value = stack.pop()
        if type(value) is str:
            leak_counts["email"] += bool(_EMAIL.search(value))
            leak_counts["phone"] += bool(_PHONE.search(value))
        elif type(value) is list:
            stack.extend(value)
        elif type(value) is dict:
            level = "top_level_list" if value is document else "nested_list"
            leak_counts[level] += sum(key in value for key in PRIVATE_KEYS)
            stack.extend(value.values())
    return [(kind, count) for kind, count in leak_counts.items() if count]
