"""Reference implementations of the jobs that replay the event log."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby, pairwise

from tests.model import values as v
from tests.model.ingestion import CURRENT_ROW_COLUMNS, Store
from tests.model.warehouse import get_ad_facts, parse_ad


def _replay(tables):
    store = Store(tables["feed_events"], [])
    versions = defaultdict(list)
    for event in v.deduplicate_and_sort(tables["feed_events"], "event_id"):
        if store.request(event["source_job_id"], event["event_id"])[0] in (
            "created",
            "updated",
        ):
            versions[event["source_job_id"]].append(event)
    return store.current, versions


def versions(tables):
    return _replay(tables)[1]


def is_open(event):
    return event["source_status"] == "ACTIVE"


def replay_current_ads(tables):
    return [
        v.select_columns(row, CURRENT_ROW_COLUMNS)
        for row in _replay(tables)[0].values()
    ]


def reconcile_current_ads(tables):
    stored = {row["source_job_id"]: row for row in tables["current_ads"]}
    replayed = _replay(tables)[0]
    fields = "source_status source_updated_at first_seen_at last_seen_at"
    for job_id in stored | replayed:
        stored_row, replayed_row = stored.get(job_id), replayed.get(job_id)
        event_ids = [
            row and row["latest_event_id"] for row in (stored_row, replayed_row)
        ]
        if not (stored_row and replayed_row):
            yield job_id, "extra_row" if stored_row else "missing_row", *event_ids
        elif event_ids[0] != event_ids[1]:
            yield job_id, "different_event", *event_ids
        elif v.select_columns(stored_row, fields) != v.select_columns(
            replayed_row, fields
        ):
            yield job_id, "different_fields", *event_ids


def open_vacancies_by_day(tables):
    transitions = Counter()
    for history in versions(tables).values():
        for was_open, event in zip(
            [False, *map(is_open, history)], history, strict=False
        ):
            if event["source_updated_at"]:
                transitions[
                    event["source_updated_at"].date(), is_open(event) - was_open
                ] += 1
    days = sorted(day for day, _ in transitions)
    open_count = 0
    for offset in range((days[-1] - days[0]).days + 1 if days else 0):
        day = days[0] + timedelta(offset)
        open_count += transitions[day, 1] - transitions[day, -1]
        yield day, transitions[day, 1], transitions[day, -1], open_count


def closed_ad_history(tables):
    for job_id, history in versions(tables).items():
        open_periods = [
            (event["source_updated_at"], next_event["source_updated_at"])
            for event, next_event in pairwise(history)
            if is_open(event)
        ]
        if open_periods and history[-1]["source_status"] == "INACTIVE":
            newest_first = [parse_ad(event["payload"]) for event in reversed(history)]
            fields = ("title", "employer_name")
            last_known = tuple(
                next((ad[f] for ad in newest_first if ad[f]), None) for f in fields
            )
            yield (
                *(job_id, open_periods[0][0], open_periods[-1][1]),
                sum(
                    (end - start for start, end in open_periods), timedelta()
                ).total_seconds(),
                sum(was_open for was_open, _ in groupby(map(is_open, history))),
                *(
                    *last_known,
                    last_known
                    != v.select_columns(newest_first[0], "title employer_name"),
                ),
            )


def backfill_market_history(tables):
    def get_week_start(event):
        day = event["source_updated_at"].date()
        return day - timedelta(day.weekday())

    @cache
    def get_dimension_keys(payload):
        facts = get_ad_facts(parse_ad(payload), tables)
        facts |= {"skill": facts.pop("skills"), "city": facts["city"] or ["UNKNOWN"]}
        return [
            ("total", "(all)"),
            *((name, value) for name, values in facts.items() for value in values),
        ]

    dated_histories = [
        history
        for history in versions(tables).values()
        if history[0]["source_updated_at"]
    ]
    weeks = sorted(
        get_week_start(event) for history in dated_histories for event in history
    )
    previous_ids_by_key = {}
    for offset in range(0, (weeks[-1] - weeks[0]).days + 1 if weeks else 0, 7):
        week, ids_by_key = weeks[0] + timedelta(offset), {}
        for history in dated_histories:
            for event in filter(
                is_open, [e for e in history if get_week_start(e) <= week][-1:]
            ):
                for key in get_dimension_keys(event["payload"]):
                    ids_by_key.setdefault(key, set()).add(event["source_job_id"])
        for key in ids_by_key | previous_ids_by_key:
            current = ids_by_key.get(key, set())
            previous = previous_ids_by_key.get(key, set())
            yield week, *key, len(current), len(current - previous), len(
                previous - current
            )
        previous_ids_by_key = ids_by_key


def payload_field_changes(tables):
    changes = Counter()
    job_ids_by_field = defaultdict(set)
    for job_id, history in versions(tables).items():
        for old, new in pairwise(v.parse_json(event["payload"]) for event in history):
            for key in (
                old | new if isinstance(old, dict) and isinstance(new, dict) else []
            ):
                before, after = (
                    key in payload and v.canonical(payload[key])
                    for payload in (old, new)
                )
                if before != after:
                    changes[key, key in old, key in new] += 1
                    job_ids_by_field[key].add(job_id)
    for key, job_ids in job_ids_by_field.items():
        yield key, changes[key, 0, 1], changes[key, 1, 0], changes[key, 1, 1], len(
            job_ids
        )


def stream_open_vacancy_counts(tables):
    ads = [
        parse_ad(h[-1]["payload"]) for h in versions(tables).values() if is_open(h[-1])
    ]
    ads_by_employer = v.group_by(
        ads, lambda ad: (ad["employer_name"] or "").lower() or "Unknown"
    )
    for employer, group in ads_by_employer.items():
        positions = [
            1 if ad["position_count"] is None else ad["position_count"] for ad in group
        ]
        yield employer, len(group), sum(positions)
