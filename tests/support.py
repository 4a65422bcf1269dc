"""Helpers for building test tables and comparing results."""

import json
import os
import re
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from jobtide.plans import get_equivalent_sql
from jobtide.session import BROADCAST_BYTES, BUCKET_ROWS, SLICE_ROWS
from jobtide.sources import tables
from jobtide.sources.store import Transaction

ALL_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]

# Low thresholds force small test tables through the large-data code paths.
LARGE_DATA_SETTINGS = {SLICE_ROWS: "5", BROADCAST_BYTES: "0", BUCKET_ROWS: "60"}

FAKE_EMAIL = "kim.madeup@mail.example"


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_arrow(table, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema.toNullable()))


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(folder: Path, **rows) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow(table, rows.get(table.name, [])), table.path(str(folder))
        )
    return str(folder)


@cache
def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(table.path(data_dir)).to_pylist()
        for table in ALL_TABLES
    }


def collect_dicts(result) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_tuples(result) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(result)]


def stored_rows(store, excluded_tables=()) -> dict[str, list[str]]:
    """Return each table's rows as sorted strings, without the cursors' wall-clock ``updated_at``."""
    snapshot = store.snapshot()
    names = (name for name in snapshot.table_names if name not in excluded_tables)
    return {
        name: sorted(map(str, collect_dicts(snapshot.read(name).drop("updated_at"))))
        for name in names
    }


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, rounding floats to 12 significant digits."""

    def normalise(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalise, value))
        return float(f"{value:.12g}") if isinstance(value, float) else value

    actual = Counter(map(normalise, actual))
    expected = Counter(map(normalise, expected))
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert not surplus and not missing, f"surplus {surplus[:3]}, missing {missing[:3]}"


def run_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(get_equivalent_sql(name)).to_arrow_table()


@cache
def result_columns() -> dict[str, str]:
    """Return each job's output schema: the column names and types that consumers rely on."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines)


def job_name(job) -> str:
    return job.__name__


def make_isolated_session(spark, settings):
    """Create a separate Spark session so that its settings do not affect other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_broadcast_keys(rows) -> set[str]:
    """Return the single-column broadcast join keys in the physical plan of ``rows``."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+L?\]", plan))


def capture_broadcast_keys(monkeypatch) -> dict[str, set[str]]:
    """Return a dict that accumulates :func:`get_broadcast_keys` by table on each store write."""
    keys_by_table = {}
    original_write = Transaction._write

    def spy_write(transaction, name, rows, *args):
        keys_by_table.setdefault(name, set()).update(get_broadcast_keys(rows))
        return original_write(transaction, name, rows, *args)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    return keys_by_table


def january_timestamp(day, hour=0):
    """Return a UTC timestamp in January 2026, or None if ``day`` is None."""
    return day and datetime(2026, 1, day, hour, tzinfo=UTC)


def make_delivery(seq, event_id, job_id="ad", updated=1, **columns):
    """Build a valid delivery of an active ad with fake contact data."""
    ad = {"title": f"Title of {event_id}", "contactList": [{"email": FAKE_EMAIL}]}
    return {
        "arrival_seq": seq,
        "source_event_id": event_id,
        "source_job_id": job_id,
        "source_status": "ACTIVE",
        "source_updated_at": january_timestamp(updated),
        "received_at": january_timestamp(20, seq % 24),
        "payload": json.dumps(ad),
    } | columns


def make_feed_page(seq, items=(), link=None, **columns):
    """Build a successful feed response with the given items and next-page link."""
    return {
        "page_seq": seq,
        "feed_name": "main",
        "feed_url": "https://jobs.example/v2/changes",
        "status_code": 200,
        "body": json.dumps({"id": f"p{seq}", "items": items, "next_url": link}),
        "fetched_at": january_timestamp(20, seq % 24),
    } | columns


def make_feed_item(event_id, job_id="ad", updated=1):
    """Build a feed item for an active ad with fake contact data."""
    ad = {"uuid": job_id, "status": "ACTIVE", "contactList": [{"email": FAKE_EMAIL}]}
    ad |= {
        "title": "Analyst",
        "employer": {"name": "Acme"},
        "published": "2026-01-01T00:00:00Z",
    }
    return {
        "id": event_id,
        "date_modified": january_timestamp(updated).isoformat(),
        "ad": ad,
    }


def make_current_ad(job_id, status="ACTIVE", **ad):
    """Build a ``current_ads`` row whose payload contains the given fields."""
    return {
        "source_job_id": job_id,
        "latest_event_id": 1,
        "source_status": status,
        "first_seen_at": january_timestamp(1),
        "last_seen_at": january_timestamp(2),
        "current_payload": json.dumps(ad),
    }
