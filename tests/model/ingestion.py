"""Reference implementations that update the event log, current ads and feed cursors row by row."""

from collections import Counter

from tests.model import feed
from tests.model import values as v

_CURSOR_COLUMNS = "feed_name next_url etag last_modified last_successful_poll_at last_event_source_time"
CURRENT_ROW_COLUMNS = """source_job_id latest_event_id source_status source_updated_at first_seen_at
    last_seen_at current_payload"""


class Store:
    def __init__(self, events, current):
        self.events = {event["event_id"]: event for event in events}
        self.by_source_id = {event["source_event_id"]: event for event in events}
        self.current = {row["source_job_id"]: row for row in current}

    def event_of(self, job_id, event_id):
        event = self.events.get(event_id)
        return event if event and event["source_job_id"] == job_id else None

    def request(self, job_id, event_id):
        """Apply a state change. Return (operation, resulting current event or None if rejected)."""
        event = self.event_of(job_id, event_id)
        row = self.current.get(job_id)
        if not event or not (event["source_status"] or "").strip():
            return "unusable_status" if event else "event_not_found", None
        if row:
            current_event = self.event_of(job_id, row["latest_event_id"])
            if current_event is None or current_event is event:
                return "unchanged" if current_event else "broken_state", current_event
            timestamps = {
                current_event["source_updated_at"],
                event["source_updated_at"],
            } - {None}
            if len(timestamps) < 2:
                return "ordering_unresolved", current_event
            if max(timestamps) == current_event["source_updated_at"]:
                return "stale_event_ignored", current_event
        self.current[job_id] = event | {
            "latest_event_id": event_id,
            "first_seen_at": row["first_seen_at"] if row else event["ingested_at"],
            "last_seen_at": v.max_non_null(
                row and row["last_seen_at"], event["ingested_at"]
            ),
            "current_payload": event["payload"],
        }
        return "updated" if row else "created", event

    def deliver(self, delivery):
        if delivery["reason"]:
            return delivery | {
                "outcome": delivery["reason"],
                "kept": None,
                "operation": None,
            }
        new_event = delivery | {
            "event_id": ("new", len(self.events)),
            "ingested_at": delivery["received_at"],
            "contact_data_removed": True,
            "is_new": True,
        }
        stored_event = self.by_source_id.setdefault(
            delivery["source_event_id"], new_event
        )
        self.events[stored_event["event_id"]] = stored_event
        operation, _ = self.request(delivery["source_job_id"], stored_event["event_id"])
        outcome = "inserted" if stored_event is new_event else "duplicate"
        return delivery | {
            "outcome": outcome,
            "kept": stored_event,
            "operation": operation,
        }

    def summary(self):
        event_counts = Counter(event["source_job_id"] for event in self.events.values())
        for job_id, row in self.current.items():
            event = self.event_of(job_id, row["latest_event_id"]) or {}
            state = v.select_columns(
                row, "source_status source_updated_at first_seen_at last_seen_at"
            )
            source_id = event.get("source_event_id")
            digest = event.get("payload_hash")
            yield job_id, source_id, *state, digest, event_counts[job_id]


def replay_deliveries(tables):
    store = Store(tables["feed_events"], tables["current_ads"])
    rows = v.deduplicate_and_sort(tables["deliveries"], "arrival_seq")
    return store, [
        store.deliver(feed.validate_delivery(row, v.parse_json(row["payload"])))
        for row in rows
    ]


def replay_pages(tables):
    store = Store(tables["feed_events"], tables["current_ads"])
    return store, [store.deliver(item) for item in feed.items(tables)]


def _replay_requests(tables):
    store = Store(tables["feed_events"], tables["current_ads"])
    outcomes = []
    for row in v.deduplicate_and_sort(tables["state_requests"], "request_seq"):
        operation, event = store.request(
            row["source_job_id"], row["candidate_event_id"]
        )
        current = (
            v.select_columns(event, "event_id source_updated_at")
            if event
            else (None, None)
        )
        outcomes.append(
            (*row.values(), operation, *current, operation in ("created", "updated"))
        )
    return store, outcomes


def ingest_deliveries(tables):
    return replay_deliveries(tables)[0].summary()


def ingest_feed_pages(tables):
    return replay_pages(tables)[0].summary()


def state_change_outcomes(tables):
    return _replay_requests(tables)[1]


def merge_current_ads(tables):
    return [
        v.select_columns(row, CURRENT_ROW_COLUMNS)
        for row in _replay_requests(tables)[0].current.values()
    ]


def resume_interrupted_ingest(tables):
    store, _ = replay_deliveries(tables)
    columns = """source_event_id source_job_id source_status source_updated_at ingested_at
        payload_hash"""
    for event_id, event in store.events.items():
        latest_event_id = store.current.get(event["source_job_id"], {}).get(
            "latest_event_id"
        )
        yield *v.select_columns(
            event, columns
        ), "is_new" in event, latest_event_id == event_id


def redelivery_conflicts(tables):
    compared_columns = (
        "source_job_id",
        "source_status",
        "source_updated_at",
        "payload_hash",
    )
    for row in replay_deliveries(tables)[1]:
        if row["outcome"] == "duplicate":
            mismatches = [
                row[column] != row["kept"][column] for column in compared_columns
            ]
            if any(mismatches):
                origin = "delivery" if "is_new" in row["kept"] else "log"
                yield row["arrival_seq"], row["source_event_id"], origin, *mismatches


def run_metrics(tables):
    by_run = v.group_by(replay_deliveries(tables)[1], "run_id")
    for run in tables["ingest_runs"]:
        rows = by_run[run["run_id"]]
        counts = Counter(
            label for row in rows for label in (row["outcome"], row["operation"])
        )
        updated_statuses = [
            row["kept"]["source_status"]
            for row in rows
            if row["operation"] == "updated"
        ]
        yield (
            *v.select_columns(run, "run_id run_status"),
            run["completed_at"]
            and (run["completed_at"] - run["started_at"]).total_seconds(),
            *(
                len(rows),
                counts["inserted"],
                counts["duplicate"],
                sum(bool(r["reason"]) for r in rows),
            ),
            *(counts["created"], counts["updated"], updated_statuses.count("INACTIVE")),
        )


def cursors(tables):
    by_feed = {row["feed_name"]: dict(row) for row in tables["feed_progress"]}
    for page in feed.pages(tables):
        if page["ok"]:
            row = by_feed.setdefault(
                page["feed_name"], dict.fromkeys(_CURSOR_COLUMNS.split())
            )
            row |= {
                column: page[column]
                for column in ("feed_name", "etag", "last_modified")
            }
            row["next_url"], row["updated_at"] = (
                page["next_url"] or page["url"],
                page["fetched_at"],
            )
            last_poll_at = row["last_successful_poll_at"]
            row["last_successful_poll_at"] = v.max_non_null(
                last_poll_at, page["fetched_at"]
            )
    for item in feed.items(tables):
        if not item["reason"]:
            row, event_time = by_feed[item["feed_name"]], item["source_updated_at"]
            row["last_event_source_time"] = v.max_non_null(
                row["last_event_source_time"], event_time
            )
    return list(by_feed.values())


def advance_feed_progress(tables):
    return [v.select_columns(row, _CURSOR_COLUMNS) for row in cursors(tables)]


def resume_from_feed_progress(tables):
    def get_fetch_month(page):
        return page["fetched_at"].date().replace(day=1)

    store, progress = (
        Store(tables["feed_events"], tables["current_ads"]),
        tables["feed_progress"],
    )
    pages = v.deduplicate_and_sort(tables["feed_pages"], "page_seq")
    for month in sorted(set(map(get_fetch_month, pages))):
        watermarks = {
            row["feed_name"]: row["last_successful_poll_at"] for row in progress
        }
        available_pages = [page for page in pages if get_fetch_month(page) <= month]
        pending_pages = [
            p
            for p in available_pages
            if not (watermark := watermarks.get(p["feed_name"]))
            or p["fetched_at"] > watermark
        ]
        progress = cursors({"feed_pages": pending_pages, "feed_progress": progress})
        yield from (
            (month, *row)
            for row in _simulate_run(store, progress, available_pages, pending_pages)
        )


def simulate_landing_runs(tables, landing_snapshots):
    store, processed_pages = Store(tables["feed_events"], tables["current_ads"]), []
    for run_number, snapshot in enumerate(landing_snapshots, 1):
        available_pages, processed_seqs = v.deduplicate_and_sort(
            snapshot, "page_seq"
        ), {page["page_seq"] for page in processed_pages}
        pending_pages = [
            page for page in available_pages if page["page_seq"] not in processed_seqs
        ]
        processed_pages += pending_pages
        progress = cursors(tables | {"feed_pages": processed_pages})
        yield from (
            (run_number, *row)
            for row in _simulate_run(store, progress, available_pages, pending_pages)
        )


def ingest_landed_files(tables):
    return simulate_landing_runs(tables, [tables["feed_pages"]])


def _simulate_run(store, progress, available_pages, pending_pages):
    run_tables = {"feed_pages": pending_pages}
    counts = Counter((page["feed_name"], page["ok"]) for page in feed.pages(run_tables))
    for row in map(store.deliver, feed.items(run_tables)):
        labels = ("failed" if row["reason"] else row["outcome"], row["operation"])
        counts.update((row["feed_name"], label) for label in labels)
    for name, feed_pages in v.group_by(available_pages, "feed_name").items():
        cursor = next((row for row in progress if row["feed_name"] == name), {})
        processed_count = counts[name, True] + counts[name, False]
        record_counts = (
            counts[name, label]
            for label in "failed inserted duplicate created updated".split()
        )
        position = cursor.get("next_url"), cursor.get("last_successful_poll_at")
        yield name, len(feed_pages) - processed_count, processed_count, counts[
            name, False
        ], *record_counts, *position


def stream_feed_pages(tables):
    rows = replay_pages(tables)[1]
    insert_counts = Counter(
        row["feed_name"] for row in rows if row["outcome"] == "inserted"
    )
    return [
        (*cursor, insert_counts[cursor[0]]) for cursor in advance_feed_progress(tables)
    ]


def stream_append_events(tables):
    columns = """source_event_id arrival_seq source_job_id feed_page_id source_status
        source_updated_at received_at payload_hash"""
    return [
        v.select_columns(r, columns)
        for r in replay_deliveries(tables)[1]
        if r["outcome"] == "inserted"
    ]
