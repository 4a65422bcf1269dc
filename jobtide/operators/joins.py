"""Size-aware broadcast joins, salted joins for skewed keys, and global aggregates."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from jobtide.functions.expressions import literal
from jobtide.session import BROADCAST_BYTES, PUSHED_KEYS, SLICE_ROWS, get_setting
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize
from jobtide.sources.tally import ObservedMetrics, estimate_broadcast_size

# Estimated size of a broadcast hash table entry with a few numeric columns.
_BYTES_PER_ENTRY = 64

# Lower bound on the size limit of a broadcast slice, regardless of the configured threshold.
_SMALLEST_SLICE_BYTES = 1 << 20

# Key pushdown requires keys within this length, and at least this many stored rows per key.
_MAX_PUSHDOWN_KEY_LENGTH = 256
_ROWS_PER_PUSHDOWN_KEY = 10

_ROWS_PER_SALT = 500

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1_000

_MAX_TILE_ROWS = 20_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the uncompressed size of ``rows`` fits ``spark.jobtide.broadcastBytes``."""
    return _estimate_size_bytes(rows) <= get_setting(rows.sparkSession, BROADCAST_BYTES)


def broadcast_slices(table: DataFrame, key: str) -> Iterator[tuple[Column, DataFrame]]:
    """Split ``table`` into broadcastable slices by a hash of its unique ``key``.

    Yields ``(predicate, slice)`` pairs, where the predicate selects the slice's keys. Use this when
    the other side of a join must not be shuffled.
    """
    max_bytes = max(
        get_setting(table.sparkSession, BROADCAST_BYTES), _SMALLEST_SLICE_BYTES
    )
    num_slices = _estimate_size_bytes(table) // max_bytes + 1
    for slice_id in range(num_slices):
        in_slice = pmod(xxhash64(key), lit(num_slices)) == slice_id
        yield in_slice, broadcast(table.where(in_slice))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows.selectExpr(estimate_broadcast_size(rows.columns)).first()[0]


class SizedTable:
    """A table materialized once for repeated joins, with its size measured during the write."""

    def __init__(self, rows: DataFrame, scratch: Folder | None = None):
        metrics = ObservedMetrics(size=estimate_broadcast_size(rows.columns))
        self.rows = materialize(metrics.of(rows), scratch)
        self.size = metrics["size"]

    def fits(self, size_factor: int = 1) -> bool:
        """Check whether the table size times ``size_factor`` is within the broadcast threshold."""
        return self.size * size_factor <= get_setting(
            self.rows.sparkSession, BROADCAST_BYTES
        )

    def lookup(
        self, rows: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` with this table, as in :func:`lookup`."""
        if self.fits():
            return rows.join(broadcast(self.rows), on, how)
        return salted_join(rows, self.rows, on, how)

    def prefilter(self, rows: DataFrame, key: str) -> DataFrame:
        """Semi-join ``rows`` with this table on ``key``, unless that would require a shuffle."""
        keys = broadcast(self.rows.select(key))
        return rows.join(keys, key, "left_semi") if self.fits() else rows


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``table``, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` to avoid skew.

    The keys of ``rows`` are counted first. Rows with the most frequent keys are spread across
    tasks, and their matches in ``table`` are replicated for each salt. The salt depends on a row's
    content and partition, so duplicate rows also spread and task retries are deterministic.
    """
    keys = [on] if isinstance(on, str) else on
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        rows.groupBy(expr(key_hash).alias("key_hash"))
        .agg(count("*").alias("size"))
        .where(col("size") > _ROWS_PER_SALT)
        .orderBy(desc("size"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return rows.join(table, keys, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salts = min(num_partitions, math.ceil(hot_keys[0].size / _ROWS_PER_SALT))
    hot_hashes = ", ".join(f"{row.key_hash}L" for row in hot_keys)
    num_salts = expr(f"IF({key_hash} IN ({hot_hashes}), {max_salts}, 1)")
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_global_aggregates(
    rows: DataFrame, table: DataFrame, **aggregates: str
) -> DataFrame:
    """Add aggregates over all of ``table`` to every row, as scalar subqueries."""
    return rows.withColumns(
        {
            name: table.selectExpr(aggregate).scalar()
            for name, aggregate in aggregates.items()
        }
    )


@dataclass(frozen=True)
class BatchScope:
    """Selects strategies for joining a batch with large stored tables, based on its row count.

    ``stored_rows`` is the number of stored rows in files that support data skipping by key.
    """

    row_count: int
    scratch: Folder | None = None
    stored_rows: int = 0

    def narrow(self, table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
        """Drop the rows of ``table`` whose ``key`` is not in ``batch``."""
        return self.only(batch, key)(table)

    def only(self, batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
        """Return a function that applies :meth:`narrow` to any table.

        Small key sets are pushed down to the scan, where Parquet statistics and Bloom filters prune
        row groups. Larger sets are broadcast as hashes, and only the largest need a shuffle.
        """
        if key_predicate := self._listed(batch, key):
            return lambda table: table.where(key_predicate)
        if not self.is_small(batch):
            keys = batch.select(key).distinct()
            return lambda table: table.join(keys, key, "left_semi")
        hashes = broadcast(
            batch.dropna(subset=key).selectExpr(f"xxhash64({key}) AS _batch_key")
        )
        return lambda table: table.join(
            hashes, expr(f"xxhash64({key}) = _batch_key"), "left_semi"
        )

    def fetch(
        self, parts: Sequence[DataFrame], wanted: DataFrame, key: str
    ) -> DataFrame:
        """Join the ``parts`` of a wide table with ``wanted``, which has a few numeric columns.

        The wide rows are not shuffled if the batch is small, or if they are bucketed by ``key``.
        """

        def join_part(part: DataFrame) -> DataFrame:
            # Filter to the part's key range, so a part with few buckets does not receive all keys.
            key_bounds = (
                part.select(agg_fn(key)).scalar() for agg_fn in (F.min, F.max)
            )
            return (
                wanted.where(col(key).between(*key_bounds)) if parts[1:] else wanted
            ).join(part, key)

        if not self.is_small(wanted):
            return reduce(DataFrame.union, map(join_part, parts))
        table = reduce(DataFrame.union, parts).where(
            self._listed(wanted, key) or "true"
        )
        return broadcast(wanted).join(table, key)

    def is_small(self, rows: DataFrame) -> bool:
        """Check whether a few numeric columns per batch row fit the session's broadcast limit."""
        return self.row_count * _BYTES_PER_ENTRY <= get_setting(
            rows.sparkSession, BROADCAST_BYTES
        )

    def rows_to_bucket(self, rows: DataFrame) -> int:
        """Return the batch's row count if it is large enough to need bucketing, otherwise 0."""
        return 0 if self.is_small(rows) else self.row_count

    def _listed(self, batch: DataFrame, key: str) -> str | None:
        """Build an IN predicate from the batch's integer or string keys, if few and short enough."""
        max_keys = min(
            get_setting(batch.sparkSession, PUSHED_KEYS),
            self.stored_rows // _ROWS_PER_PUSHDOWN_KEY,
        )
        if not 0 < self.row_count <= max_keys:
            return None
        text = f"string({key})"
        is_pushable = f"octet_length({text}) <= {_MAX_PUSHDOWN_KEY_LENGTH} AND is_valid_utf8({text})"
        keys_df = batch.dropna(subset=key).selectExpr(f"IF({is_pushable}, {key}, NULL)")
        keys = keys_df.toArrow().column(0).unique().to_pylist()
        if None in keys:
            return None
        literals = (
            literal(value) if isinstance(value, str) else f"{value}L" for value in keys
        )
        return f"{key} IN ({', '.join(literals)})" if keys else "false"

    def within(self, part: DataFrame) -> "BatchScope":
        """Return the scope of a subset of the batch, counting it only if the plan could change."""
        return self if self.is_small(part) else replace(self, row_count=part.count())

    def may_be_skewed(self, rows: DataFrame) -> bool:
        """Check whether the batch exceeds the session's per-task row limit."""
        return self.row_count > get_setting(rows.sparkSession, SLICE_ROWS)

    def shuffled(self, rows: DataFrame) -> DataFrame:
        """Hint a sort-merge join, so a large batch that compresses well is not broadcast."""
        return rows.hint("merge") if self.may_be_skewed(rows) else rows

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if the batch may need slicing, which reads them twice."""
        return materialize(rows, self.scratch) if self.may_be_skewed(rows) else rows


def join_on_anchor(
    documents: DataFrame,
    key: str,
    anchors: str,
    patterns: DataFrame,
    force_broadcast: bool = False,
) -> DataFrame:
    """Join each document with the patterns whose ``anchor`` is in its ``anchors`` array.

    A small pattern table is broadcast to avoid shuffling the documents. Otherwise only the unique
    document ``key`` is shuffled with each anchor, so the text is not duplicated per anchor.
    """
    # Exploding a precomputed column stays within whole-stage codegen, which avoids row copies.
    # explode_outer stops the optimizer from recomputing the array for an emptiness check.
    exploded = (
        documents.withColumn("_anchors", expr(anchors))
        .withColumn("anchor", explode_outer("_anchors"))
        .drop("_anchors")
    )
    if force_broadcast or fits_broadcast(patterns):
        return exploded.join(broadcast(patterns), "anchor")
    pairs = salted_join(exploded.select(key, "anchor"), patterns, "anchor", "inner")
    return documents.join(pairs, key)


def cogroup_by_tile(
    queries: DataFrame, rows: DataFrame, cell: list[str], scratch: Folder | None = None
) -> PandasCogroupedOps:
    """Cogroup both sides into bounded tiles, pairing each query with each row in its cell once.

    Each side is split by a hash of its first column, which should be a unique key. Both sides are
    read twice.
    """
    tile_rows = min(_MAX_TILE_ROWS, get_setting(rows.sparkSession, SLICE_ROWS))
    # One row for each cell present on both sides.
    tile_counts = materialize(
        queries.selectExpr(*cell, "true AS is_query")
        .union(rows.selectExpr(*cell, "false"))
        .groupBy(*cell)
        .agg(
            expr(f"ceil(count_if(is_query) / {tile_rows}) AS query_tiles"),
            expr(f"ceil(count_if(NOT is_query) / {tile_rows}) AS row_tiles"),
        )
        .where("query_tiles > 0 AND row_tiles > 0"),
        scratch,
    )

    def group_by_tile(df: DataFrame, tile_col: str, other_tile_col: str) -> GroupedData:
        """Assign each row to one tile on its side and replicate it across the other side's."""
        return (
            lookup(df, tile_counts, cell)
            .withColumn(tile_col, expr(f"pmod(xxhash64({df.columns[0]}), {tile_col}s)"))
            .withColumn(
                other_tile_col, expr(f"explode(sequence(0, {other_tile_col}s - 1))")
            )
            # Re-alias the columns to avoid ambiguity when both sides come from the same table.
            .select(
                *(
                    col(name).alias(name)
                    for name in (*df.columns, tile_col, other_tile_col)
                )
            )
            .groupBy(*cell, "query_tile", "row_tile")
        )

    return group_by_tile(queries, "query_tile", "row_tile").cogroup(
        group_by_tile(rows, "row_tile", "query_tile")
    )
