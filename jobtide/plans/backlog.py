"""Track which files in a landing directory a store has not yet processed.

A file is identified by its path, size and modification time. The batch that finishes a file marks
it as processed in the same commit as its rows, so a run reads only new or rewritten files,
regardless of how old their rows are or which other files have expired. A batch that processes part
of a file commits a per-file high-water mark, so those rows are not reprocessed even if files arrive
or expire before the next run. Files must appear atomically; prefix their names with a dot or ``_``
while they are being written.
"""

import posixpath
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    percentile_approx,
    when,
)

from jobtide.errors import RejectedInputError
from jobtide.sources.files import Folder, escape_glob
from jobtide.sources.store import Snapshot, Transaction
from jobtide.sources.tables import Table

PROCESSED_FILES = "taken_files"

_FILE_COLUMNS = ["path", "size", "modified_at"]

# The batch that finished a file or, for a partial file, the last sequence number processed.
_PROGRESS_COLUMNS = ["batch_no", "taken_up_to"]


class Backlog:
    """The files of ``table`` under the path ``place`` that ``consumer`` has not fully processed.

    If ``folders`` is given, those are listed instead of ``place``. As with any file scan, only the
    listing is held in memory.
    """

    def __init__(
        self,
        tables: Snapshot,
        table: Table,
        place: str,
        consumer: str,
        file_format: str = "parquet",
        folders: Sequence[str] | None = None,
    ):
        self._spark = tables.spark
        self._table = table
        self._format = file_format
        root = Folder(tables.spark, place)
        self._source = f"{consumer} from {root.uri()}"
        # Set basePath so that partition columns are still discovered from subdirectory names.
        self._options = {"basePath": place} if root.is_folder() else {}
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([place] if folders is None else list(folders))
        files = files.select("path", "length", "modificationTime").toDF(*_FILE_COLUMNS)
        if PROCESSED_FILES in tables.table_names:
            checkpoint = tables.read(PROCESSED_FILES).where(
                col("source") == self._source
            )
            files = files.join(checkpoint.drop("source"), _FILE_COLUMNS, "left")
        missing_columns = {
            n: lit(None).cast("long")
            for n in _PROGRESS_COLUMNS
            if n not in files.columns
        }
        files = files.withColumns(missing_columns).select(
            *_FILE_COLUMNS, *_PROGRESS_COLUMNS
        )
        self._landed = files.toArrow().sort_by("path")
        self._new = self._landed.filter(pc.is_null(self._landed["batch_no"]))

    @classmethod
    def of_table(
        cls, tables: Snapshot, table: Table, data_dir: str, consumer: str
    ) -> "Backlog":
        """Return the backlog of an append-only table in a data directory or another store."""
        source = Snapshot(tables.spark, data_dir)
        folders = source.paths(table.name) if table.name in source.table_names else None
        return cls(tables, table, table.path(data_dir), consumer, folders=folders)

    def __len__(self) -> int:
        return len(self._new)

    def is_due(self, tables: Snapshot) -> bool:
        """Return whether files are pending or a first batch is needed to create the tables."""
        return bool(self) or self._source not in tables.position

    def read(self) -> DataFrame:
        """Read the unprocessed rows from new and partially processed files."""

        def load(paths: list[str]) -> DataFrame:
            return self._table.load(self._spark, paths, self._format, **self._options)

        return self._rows_left(load) if self else load([])

    def stream(self) -> DataFrame:
        """Read the unprocessed rows as a stream. Requires at least one pending file."""

        def load_stream(paths: list[str]) -> DataFrame:
            patterns = (
                f"{folder}/{{{','.join(map(posixpath.basename, files))}}}"
                for folder, files in groupby(paths, key=posixpath.dirname)
            )
            streams = (
                self._table.stream(self._spark, p, self._format, **self._options)
                for p in patterns
            )
            return reduce(DataFrame.unionByName, streams)

        return self._rows_left(load_stream)

    def batches(self, max_batches: int) -> list[tuple[Column, int | None]]:
        """Batch pending rows with :func:`split_sequence_ranges`, for use with :meth:`mark_taken`."""
        return split_sequence_ranges(
            self.read(), self._table.id_column, max_batches
        ) or [(lit(True), None)]

    def mark_taken(self, tables: Transaction, up_to: int | None = None) -> None:
        """Mark pending files as processed, either fully or through sequence number ``up_to``.

        Entries for expired files are dropped, so the checkpoint never outgrows the file listing.
        """
        tables.position[self._source] = tables.version
        batch_no = coalesce("batch_no", lit(tables.version if up_to is None else None))
        high_water_mark = when(isnull(batch_no), greatest("taken_up_to", lit(up_to)))
        checkpoint = self._spark.createDataFrame(self._landed).select(
            *_FILE_COLUMNS,
            batch_no.alias("batch_no"),
            high_water_mark.alias("taken_up_to"),
            lit(self._source).alias("source"),
        )
        if PROCESSED_FILES in tables.table_names:
            other_sources = tables.read(PROCESSED_FILES).where(
                col("source") != self._source
            )
            checkpoint = checkpoint.unionByName(other_sources, allowMissingColumns=True)
        tables.replace(PROCESSED_FILES, checkpoint.coalesce(1))

    def _rows_left(self, scan: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Union one ``scan`` per distinct high-water mark, pushing the mark down as a filter."""
        paths_by_mark: dict[int | None, list[str]] = {}
        for file in self._new.select(["path", "taken_up_to"]).to_pylist():
            paths_by_mark.setdefault(file["taken_up_to"], []).append(
                escape_glob(file["path"])
            )
        sequence_column = col(self._table.id_column)
        scans = (
            (
                scan(paths)
                if high_water_mark is None
                else scan(paths).where(sequence_column > high_water_mark)
            )
            for high_water_mark, paths in paths_by_mark.items()
        )
        return reduce(DataFrame.unionByName, scans)


def split_sequence_ranges(
    df: DataFrame, sequence_column: str, max_ranges: int
) -> list[tuple[Column, int | None]]:
    """Split rows into at most ``max_ranges`` consecutive sequence ranges of similar size.

    Returns a ``(predicate, upper_bound)`` pair per range, with ``None`` as the last upper bound.
    Only ``sequence_column`` is read. Raises :class:`RejectedInputError` if it contains nulls.
    """
    percentiles = [i / max_ranges for i in range(1, max_ranges + 1)]
    null_count, min_seq, max_seq, quantiles = df.select(
        count_if(isnull(sequence_column)),
        F.min(sequence_column),
        F.max(sequence_column),
        percentile_approx(sequence_column, percentiles, 100 * max_ranges),
    ).first()
    if null_count:
        raise RejectedInputError({"null_required": null_count})
    if max_seq is None:
        return []
    splits = sorted({end for end in quantiles[:-1] if min_seq <= end < max_seq})
    bounds = zip(
        [min_seq, *(end + 1 for end in splits)],
        [*splits, max_seq],
        [*splits, None],
        strict=True,
    )
    return [
        (col(sequence_column).between(start, end), split)
        for start, end, split in bounds
    ]
