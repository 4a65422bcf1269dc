"""A Parquet table store with atomic multi-table commits.

Every write goes to a new directory. A commit is a small JSON manifest, written last, that lists
each table's directories. Readers use the latest commit, so they never see a partial batch, and a
failed batch is safe to retry. Files are never overwritten or deleted.

A store expects one writer at a time.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import TYPE_CHECKING, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from jobtide.errors import ConcurrentCommitError, JobtideError
from jobtide.session import BROADCAST_BYTES, BUCKET_ROWS, get_setting
from jobtide.sources import parquet
from jobtide.sources.files import Folder
from jobtide.sources.scratch import scratch_folder
from jobtide.sources.tally import ObservedMetrics, estimate_broadcast_size

if TYPE_CHECKING:
    from jobtide.sources.tables import Table

# Lookup columns for the tables that hold payloads. The first column is the bucketing key.
_LOOKUP_COLUMNS = {
    "feed_events": ("event_id", "source_event_id"),
    "current_ads": ("source_job_id",),
}
_PAYLOADS = {"payload", "current_payload"}

# Approximate number of times one job may read a table. Each read repeats the merge of its changes.
_EXPECTED_REREADS = 64

# Compaction is worthwhile when a table is at most this many times the size of its changes.
_COMPACTION_BENEFIT_RATIO = 4

_MAX_BUCKETS = 100_000
_IS_TOMBSTONE = "_is_removal"


def without_payload(rows: DataFrame) -> DataFrame:
    """Drop payload columns so :meth:`Snapshot.read` can merge many changes with a cheap shuffle."""
    return rows.drop(*_PAYLOADS)


class _TablePart(NamedTuple):
    """A directory under the store root with write-time statistics, or the URI of an external one."""

    folder: str
    rows: int = 0
    key_bytes: int = 0
    buckets: int = 0


@dataclass
class _StoredTable:
    """Table metadata. Rows in ``changes`` supersede rows in ``parts`` with the same ``key``."""

    schema: dict
    parts: list[_TablePart] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    changes: _TablePart | None = None
    recopied_bytes: int = 0

    def __post_init__(self) -> None:
        self.parts = [_TablePart(*part) for part in self.parts]
        self.changes = self.changes and _TablePart(*self.changes)


class Snapshot:
    """A read-only view of a store's tables as of its latest commit.

    ``position`` holds the offsets the writer needs to resume, and is committed with the data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._commits = Folder(spark, f"{root}/_commits")
        latest_file = self._commits.last_name("*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        commit = json.loads(self._commits.read_text(latest_file)) if latest_file else {}
        self.position: dict[str, int] = commit.get("position", {})
        self._tables = {
            name: _StoredTable(**spec)
            for name, spec in commit.get("tables", {}).items()
        }

    @property
    def table_names(self) -> list[str]:
        """The table names in sorted order."""
        return sorted(self._tables)

    def read(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a table, applying ``transform`` (a key filter or projection) before merging changes.

        Later writes do not affect the result.
        """
        if name not in self._tables:
            raise JobtideError(f"The store has no table {name}.")
        parts, changes = map(transform, self.parts(name)), self._tables[name].changes
        if changes:
            unchanged = (self._without(name, part, changes) for part in parts)
            parts = [transform(self._rows_in(name, changes)), *unchanged]
        return reduce(DataFrame.unionByName, parts)

    def upserted(self, name: str) -> DataFrame:
        """Return the rows upserted into a table since it was last rewritten."""
        changes = self._tables[name].changes
        return self._rows_in(name, changes) if changes else self._scan(name)

    def parts(self, name: str) -> list[DataFrame]:
        """Return an append-only table as DataFrames to be joined separately.

        There is one per bucketed part, plus one for any unbucketed rows.
        """
        parts = self._tables[name].parts
        scans = [self._scan(name, part) for part in parts if part.buckets]
        return (
            scans
            if scans and len(scans) == len(parts)
            else [*scans, self.unbucketed(name)]
        )

    def unbucketed(self, name: str) -> DataFrame:
        """Return the unbucketed rows of an append-only table."""
        return self._scan(
            name, *(part for part in self._tables[name].parts if not part.buckets)
        )

    def paths(self, name: str) -> list[str]:
        """Return the data directories of an append-only table."""
        return [self._path(part) for part in self._tables[name].parts]

    def rows_written(self, name: str) -> int:
        """Return a table's row count as recorded at write time, excluding upserts."""
        return sum(part.rows for part in self._tables[name].parts)

    def _path(self, part: _TablePart) -> str:
        return part.folder if ":" in part.folder else f"{self._root}/{part.folder}"

    def _scan(
        self, name: str, *parts: _TablePart, with_removals: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        schema = schema.add(_IS_TOMBSTONE, "boolean") if with_removals else schema
        if not parts or not parts[0].buckets:
            return self.spark.read.schema(schema).parquet(*map(self._path, parts))
        uri = Folder(self.spark, self._path(parts[0])).uri()
        bucket_key = _LOOKUP_COLUMNS[name][0]
        return parquet.read_buckets(
            self.spark, uri, schema, bucket_key, parts[0].buckets
        )

    def _rows_in(self, name: str, changes: _TablePart) -> DataFrame:
        rows = self._scan(name, changes, with_removals=True)
        return rows.where(isnull(_IS_TOMBSTONE)).drop(_IS_TOMBSTONE)

    def _without(self, name: str, rows: DataFrame, changes: _TablePart) -> DataFrame:
        # Read the keys as unbucketed so that they are the shuffled side of the join.
        changed_keys = self._scan(name, changes._replace(buckets=0)).select(
            *self._tables[name].key
        )
        # A broadcast goes through the driver on every read. For large key sets, that only pays off
        # when it avoids shuffling payloads.
        prefer_broadcast = self._are_few(name, changes) or not _PAYLOADS.isdisjoint(
            rows.columns
        )
        join_hint = (
            "broadcast" if prefer_broadcast and self._is_small(changes) else "merge"
        )
        return rows.join(
            changed_keys.hint(join_hint), changed_keys.columns, "left_anti"
        )

    def _are_few(self, name: str, changes: _TablePart) -> bool:
        """Return whether the changed keys are cheap enough to broadcast on every read.

        Summed over all expected reads, they must fit the broadcast limit or the table's row count.
        """
        return changes.key_bytes * _EXPECTED_REREADS <= get_setting(
            self.spark, BROADCAST_BYTES
        ) or changes.rows * _EXPECTED_REREADS <= self.rows_written(name)

    def _is_small(self, *parts: _TablePart) -> bool:
        return sum(part.key_bytes for part in parts) <= get_setting(
            self.spark, BROADCAST_BYTES
        )


class Transaction(Snapshot):
    """A set of writes committed atomically when the ``with`` block exits without an error.

    The transaction reads its own writes. Each write returns a scan of the rows it wrote, and
    different tables may be written from different threads. Rows with payloads are bucketed if the
    caller passes an estimated row count as ``bucketed_rows``.
    """

    def __enter__(self) -> "Transaction":
        self.version += 1
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is not None:
            return
        tables = {name: asdict(table) for name, table in self._tables.items()}
        commit = {"position": self.position, "tables": tables}
        if not self._commits.publish_text(
            f"{self.version:012d}.json", json.dumps(commit)
        ):
            raise ConcurrentCommitError(
                f"Version {self.version} was committed by another writer."
            )

    def create(self, table: "Table") -> None:
        """Create an empty table."""
        self._tables[table.name] = _StoredTable(table.schema.jsonValue())

    def adopt(self, table: "Table", data_dir: str) -> None:
        """Register a table from a data directory or another store without copying or changing files."""
        source = Snapshot(self.spark, data_dir)
        source_table = source._tables.get(
            table.name, _StoredTable(table.schema.jsonValue(), [[table.file_name]])
        )

        def resolve_part(part: _TablePart) -> _TablePart:
            folder = Folder(self.spark, source._path(part))
            if not folder.exists():
                raise JobtideError(
                    f"Neither the store nor the data folder has {table.name}."
                )
            return part._replace(folder=folder.uri())

        parts = list(map(resolve_part, source_table.parts))
        changes = source_table.changes and resolve_part(source_table.changes)
        self._tables[table.name] = _StoredTable(
            source_table.schema, parts, source_table.key, changes
        )

    def replace(self, name: str, rows: DataFrame, bucketed_rows: int = 0) -> DataFrame:
        """Replace the entire contents of a table with ``rows``."""
        self._tables[name] = _StoredTable(rows.schema.jsonValue())
        return self.append(name, rows, bucketed_rows)

    def append(self, name: str, rows: DataFrame, bucketed_rows: int = 0) -> DataFrame:
        """Append ``rows`` to a table, creating it if it does not exist."""
        table = self._tables.setdefault(name, _StoredTable(rows.schema.jsonValue()))
        table.parts.append(self._write(name, rows, bucketed_rows))
        return self._scan(name, table.parts[-1])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        removed: DataFrame | None = None,
        bucketed_rows: int = 0,
    ) -> DataFrame:
        """Replace all rows matching ``rows`` on non-null ``key_columns``, and delete ``removed`` keys.

        Only the table's single changes directory is rewritten. The table is compacted once the
        cumulative cost of recopying those changes exceeds the cost of rewriting the table.
        """
        if name not in self._tables:
            return self.replace(name, rows, bucketed_rows)
        table = self._tables[name]
        table.key, old_changes = list(key_columns), table.changes
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*key_columns, lit(True).alias(_IS_TOMBSTONE)), True
            )
        table.changes = new_changes = self._write(name, rows, bucketed_rows)
        if old_changes:
            old_rows, new_rows = (
                self._scan(name, part, with_removals=True)
                for part in (old_changes, new_changes)
            )
            estimated_rows = (
                0
                if self._is_small(old_changes, new_changes)
                else old_changes.rows + new_changes.rows
            )
            merged_rows = new_rows.unionByName(
                self._without(name, old_rows, new_changes)
            )
            table.changes = self._write(name, merged_rows, estimated_rows)
            table.recopied_bytes += self._bytes_in(old_changes)
        if old_changes and table.recopied_bytes > self._bytes_in(*table.parts):
            self.compact(name)
        elif name in _LOOKUP_COLUMNS and not self._is_small(table.changes):
            self.bucket(name)
        return self._rows_in(name, new_changes)

    def settle(self, name: str) -> None:
        """Compact a table ahead of repeated reads if its pending changes are relatively large."""
        table = self._tables[name]
        if not table.changes or self._are_few(name, table.changes):
            return
        if table.changes.rows * _COMPACTION_BENEFIT_RATIO >= self.rows_written(name):
            self.compact(name)

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table into a single directory, bucketed if it has payloads."""
        bucketed_rows = (
            self.read(name, without_payload).count() if name in _LOOKUP_COLUMNS else 0
        )
        return self.replace(name, self.read(name), bucketed_rows)

    def bucket(self, name: str) -> None:
        """Rewrite the unbucketed rows of a payload table into buckets."""
        table = self._tables[name]
        unbucketed = self.unbucketed(name)
        if row_count := unbucketed.count():
            table.parts = [part for part in table.parts if part.buckets]
            self.append(name, unbucketed, row_count)

    def _bytes_in(self, *parts: _TablePart) -> int:
        return sum(Folder(self.spark, self._path(part)).size() for part in parts)

    def _write(self, name: str, rows: DataFrame, bucketed_rows: int) -> _TablePart:
        table = self._tables[name]
        lookup_columns = _LOOKUP_COLUMNS.get(name, ())
        folder = f"{name}/{self.version:012d}-{uuid4().hex}"
        uri = Folder(self.spark, f"{self._root}/{folder}").uri()
        target_buckets = math.ceil(bucketed_rows / get_setting(self.spark, BUCKET_ROWS))
        num_buckets = min(target_buckets, _MAX_BUCKETS) if lookup_columns else 0
        columns = [
            *StructType.fromJson(table.schema).names,
            *{_IS_TOMBSTONE} & set(rows.columns),
        ]
        rows = rows.selectExpr(*(f"`{column}`" for column in columns))
        metrics = ObservedMetrics(
            rows="count(*)", key_bytes=estimate_broadcast_size(table.key)
        )
        rows = metrics.of(
            rows.repartition(num_buckets, lookup_columns[0])
            if num_buckets > 1
            else rows
        )
        options = parquet.build_bloom_filter_options(lookup_columns)
        if num_buckets:
            parquet.write_buckets(rows, uri, lookup_columns[0], num_buckets, **options)
        else:
            rows.write.options(**options).parquet(uri)
        return _TablePart(folder, buckets=num_buckets, **metrics.values)


class TableStore:
    """Tables stored under ``root``, or by default in a directory deleted when the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "store").path

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def transaction(self) -> Transaction:
        """Start a transaction, to be used in a ``with`` block."""
        return Transaction(self.spark, self.root)

    def starting_from(self, data_dir: str | None, *tables: "Table") -> "TableStore":
        """Register any missing ``tables`` from ``data_dir``, or create them empty if it is ``None``."""
        transaction = self.transaction()
        missing_tables = [
            table for table in tables if table.name not in transaction.table_names
        ]
        if missing_tables:
            with transaction:
                for table in missing_tables:
                    if data_dir is None:
                        transaction.create(table)
                    else:
                        transaction.adopt(table, data_dir)
        return self
