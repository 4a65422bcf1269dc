"""Reference implementations of the data quality checks, audits and full-run summary."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

from tests.model import feed, ingestion, warehouse
from tests.model import values as v

_JSON_TYPES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}


def _payload_rules(column):
    return {
        "payload_not_object": lambda row: not isinstance(
            v.parse_json(row[column]), dict
        ),
        "contact_list_present": lambda row: "contactList"
        in v.as_object(v.parse_json(row[column])),
    }


def _blank_rules(*columns):
    return {
        f"blank_{name}": lambda row, name=name: v.is_blank(row[name])
        for name in columns
    }


def _rules(tables):
    event_keys = {
        v.select_columns(event, "event_id source_job_id")
        for event in tables["feed_events"]
    }
    return {
        "feed_events": {
            **_blank_rules("source_event_id", "source_job_id", "payload_hash"),
            **_payload_rules("payload"),
            "contact_data_not_removed": lambda row: not row["contact_data_removed"],
        },
        "current_ads": {
            **_blank_rules("source_job_id", "source_status"),
            **_payload_rules("current_payload"),
            "seen_order": lambda row: row["last_seen_at"] < row["first_seen_at"],
            "event_not_owned": lambda ad: v.select_columns(
                ad, "latest_event_id source_job_id"
            )
            not in event_keys,
        },
        "feed_progress": _blank_rules("feed_name"),
    }


def _find_violations(tables, table_name, key):
    rules = _rules(tables)[table_name].items()
    return [
        (row[key], rule)
        for row in tables[table_name]
        for rule, is_invalid in rules
        if is_invalid(row)
    ]


def check_event_constraints(tables):
    return _find_violations(tables, "feed_events", "event_id")


def check_current_constraints(tables):
    return _find_violations(tables, "current_ads", "source_job_id")


def check_progress_constraints(tables):
    return _find_violations(tables, "feed_progress", "feed_name")


def verify_ingestion_store(tables):
    """Count violations per table and rule, assuming unique keys and non-null required columns."""
    for table_name, rules in _rules(tables).items():
        counts = {
            rule: sum(map(is_invalid, tables[table_name]))
            for rule, is_invalid in rules.items()
        }
        for rule, count in (counts | {"null_required": 0, "duplicate_key": 0}).items():
            yield table_name, rule, len(tables[table_name]), count, count == 0


def audit_payload_hashes(tables):
    for event in tables["feed_events"]:
        _, digest, reason = feed.prepare_minimised(event["payload"])
        if digest != event["payload_hash"]:
            yield event["event_id"], reason or "hash_mismatch", event[
                "payload_hash"
            ], digest


def audit_contact_leaks(tables):
    for event in tables["feed_events"]:
        root, *descendants = v.walk_json(v.as_object(v.parse_json(event["payload"])))
        texts = [value for value in descendants if isinstance(value, str)]
        matches_by_type = {
            "top_level_list": ["contactList" in root],
            "nested_list": [
                "contactList" in v.as_object(value) for value in descendants
            ],
            "email": [
                re.search(r"(?ai)[a-z\d]@[a-z\d-]+\.[a-z]", text) for text in texts
            ],
            "phone": [re.search(r"(?a)\+(\d ?){7}\d", text) for text in texts],
        }
        for leak_type, matches in matches_by_type.items():
            if any(matches):
                yield event["event_id"], leak_type, event["source_job_id"], sum(
                    map(bool, matches)
                )


def payload_schema_drift(tables):
    return _detect_schema_drift(tables, dict.items)


def nested_schema_drift(tables):
    def walk_nested_fields(value, path):
        children = [("[]", element) for element in v.as_list(value)]
        for key, child in v.as_object(value).items():
            children.append(("." + re.sub(r"[\\.\[]", r"\\\g<0>", key), child))
        for segment, child in children:
            if path:
                yield "".join([*path, segment])[1:], child
            yield from walk_nested_fields(child, [*path, segment])

    return _detect_schema_drift(tables, lambda payload: walk_nested_fields(payload, []))


def refreshed_facts(tables):
    previous_event_ids = {
        row["source_job_id"]: row["latest_event_id"] for row in tables["current_ads"]
    }
    merged = [
        dict(zip(ingestion.CURRENT_ROW_COLUMNS.split(), r))
        for r in ingestion.merge_current_ads(tables)
    ]
    facts = list(warehouse.build_warehouse(tables | {"current_ads": merged}))
    employer_counts, family_counts = (
        Counter(fact[column] for fact in facts if fact[-1]) for column in (2, 6)
    )
    for row, fact in zip(merged, facts, strict=True):
        change_types = {None: "created", row["latest_event_id"]: "unchanged"}
        change_type = change_types.get(previous_event_ids.get(fact[0]), "updated")
        yield *fact, change_type, fact[2] and employer_counts[fact[2]], family_counts[
            fact[6]
        ]


def _detect_schema_drift(tables, extract_fields):
    types_by_month = {}
    for event in tables["feed_events"]:
        if isinstance(payload := v.parse_json(event["payload"]), dict):
            observed_types = types_by_month.setdefault(
                event["ingested_at"].date().replace(day=1), defaultdict(list)
            )
            for key, fields in v.group_by(
                extract_fields(payload), lambda field: field[0]
            ).items():
                observed_types[key].append(
                    {_JSON_TYPES.get(type(value)) for _, value in fields}
                )
    previous_schema = None
    for month, observed_types in sorted(types_by_month.items()):
        schema = {
            k: ",".join(sorted(set().union(*type_sets) - {None}))
            for k, type_sets in observed_types.items()
        }
        for key in schema | (previous_schema or {}):
            if previous_schema is None:
                drift = "baseline"
            elif key in schema and key in previous_schema:
                drift = (
                    "same" if schema[key] == previous_schema[key] else "type_changed"
                )
            else:
                drift = "appeared" if key in schema else "vanished"
            null_count = sum(None in type_set for type_set in observed_types[key])
            yield month, key, len(observed_types[key]), null_count, schema.get(
                key, ""
            ), drift
        previous_schema = schema


def ad_quality_report(tables):
    ads = warehouse.ads(tables)
    as_of = v.max_non_null(*(ad["last_seen_at"] for ad in ads))
    open_ads = [ad for ad in ads if ad["open"]]
    required_fields = (
        "title",
        "description",
        "employer_name",
        "publication_date",
        "expiry_date",
    )

    def expires_before(ad, day):
        return bool(ad["expiry_date"] and day and ad["expiry_date"] < day)

    failures = {
        "unexpected_status": [
            ad["source_status"] not in ("ACTIVE", "INACTIVE") for ad in ads
        ],
        "unexpected_sector": [
            ad["sector"] not in (None, "Private", "Public") for ad in ads
        ],
        "expiry_before_publication": [
            expires_before(ad, ad["publication_date"]) for ad in ads
        ],
        **{
            f"missing_{name}": [ad[name] is None for ad in open_ads]
            for name in required_fields
        },
        "expired_but_open": [expires_before(ad, as_of.date()) for ad in open_ads],
        "stale": [as_of - ad["last_seen_at"] > timedelta(30) for ad in open_ads],
    }
    return [
        (name, len(f), sum(f), v.percent(sum(f), len(f)))
        for name, f in failures.items()
    ]


def scheduled_refresh(tables):
    store, items = ingestion.replay_pages(tables)
    updated_tables = tables | {
        "feed_events": list(store.events.values()),
        "current_ads": list(store.current.values()),
        "feed_progress": ingestion.cursors(tables),
    }
    counts = Counter(
        label for item in items for label in (item["outcome"], item["operation"])
    )
    table_builders = (
        warehouse.dim_employers,
        warehouse.dim_locations,
        warehouse.extract_ad_skills,
    )
    yield (
        sum(not page["ok"] for page in feed.pages(tables)),
        *(len(items), sum(bool(item["reason"]) for item in items)),
        *(
            counts["inserted"],
            counts["duplicate"],
            counts["created"],
            counts["updated"],
        ),
        *(len(store.current), sum(ad["open"] for ad in warehouse.ads(updated_tables))),
        *(len(list(build_table(updated_tables))) for build_table in table_builders),
        sum(row[3] for row in verify_ingestion_store(updated_tables)),
    )
