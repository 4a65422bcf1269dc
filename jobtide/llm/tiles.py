"""Pairwise comparison of bucket members within tasks, without materializing pairs as rows.

An oversized bucket is split into blocks, and each pair of blocks forms a *tile* that can be
processed independently. Every pair of members is compared in exactly one of the bucket's tiles,
regardless of bucket size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobtide.operators.joins import lookup
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

BLOCK_ROWS = 512

_BLOCK_COUNT_THRESHOLD = 16
_BLOCK_GROWTH = 32


def assign_tiles(
    entries: DataFrame, scratch_dir: Folder, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each ``member`` across its tiles, replacing ``bucket`` with ``tile`` and ``side``.

    ``side`` is -1 or 1 when a tile compares two blocks, and 0 when it compares a block with itself.
    """
    # Prefer larger blocks to more blocks, since each member is replicated once per block.
    block_count_sql = f"""greatest(
        least(ceil(count(*) / {block_rows}), {_BLOCK_COUNT_THRESHOLD}),
        ceil(count(*) / {_BLOCK_GROWTH * block_rows})
    ) AS blocks"""
    large_buckets = materialize(
        entries.groupBy("bucket").agg(expr(block_count_sql)).where("blocks > 1"),
        scratch_dir,
    )
    return (
        lookup(entries, large_buckets, "bucket", "left")
        .fillna({"blocks": 1})
        .withColumn("own", expr("pmod(xxhash64(member), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "tile", expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .withColumn("side", expr("tinyint(sign(own - other))"))
        .drop("bucket", "blocks", "own", "other")
    )


def map_tiles(
    tiles: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, sorted by tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile = batch["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile, tile[-1])
            if last_tile_start:
                yield compare(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        yield from map(compare, pending)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(process_partition, schema)


def iter_row_pairs(
    batch: pa.RecordBatch, max_rows: float = math.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs, in chunks smaller than the batch.

    Tiles larger than ``max_rows`` are skipped; use :func:`iter_block_pairs` for those.
    """
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    tile_ends = np.searchsorted(tile, tile, "right")
    left = np.flatnonzero(tile_ends - np.searchsorted(tile, tile) <= max_rows)
    for offset in count(1):
        left = left[left + offset < tile_ends[left]]
        if not left.size:
            return
        candidates = left[side[left] + side[left + offset] == 0]
        yield candidates, candidates + offset


def iter_block_pairs(
    batch: pa.RecordBatch, row_threshold: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (left rows, right rows, pair mask) submatrices of tiles above ``row_threshold``."""
    _, starts, sizes = np.unique(
        batch["tile"].to_numpy(), return_index=True, return_counts=True
    )
    side = batch["side"].to_numpy()
    for start, size in zip(starts[sizes > row_threshold], sizes[sizes > row_threshold]):
        rows = np.arange(start, start + size)
        sides = rows[side[rows] <= 0], rows[side[rows] >= 0]
        for left_rows, right_rows in product(
            *(np.split(s, range(BLOCK_ROWS, len(s), BLOCK_ROWS)) for s in sides)
        ):
            yield left_rows, right_rows, (left_rows[:, None] < right_rows) | (
                side[start] != 0
            )


class SpanningForest:
    """Union-find structure that reduces a batch's edges to at most one per member."""

    def __init__(self, batch: pa.RecordBatch):
        self.members, self.member_of_row = np.unique(
            batch["member"], return_inverse=True
        )
        self._roots = np.arange(len(self.members))

    @property
    def roots(self) -> np.ndarray:
        """The smallest member of each member's connected component, aligned with ``members``."""
        return self.members[self._roots]

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of left and right rows."""
        root_pairs = self._roots[self.member_of_row[np.stack([left_rows, right_rows])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents
            root_pairs = self._roots[root_pairs]

    def link_matrix(
        self, left_rows: np.ndarray, right_rows: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Merge components along the edges of a boolean adjacency matrix.

        One edge per row and column is merged first, which makes most remaining edges redundant.
        """
        for src, dst, matrix in (
            (left_rows, right_rows, adjacency),
            (right_rows, left_rows, adjacency.T),
        ):
            has_edge = matrix.any(axis=1)
            self.link(src[has_edge], dst[matrix.argmax(axis=1)[has_edge]])
        left, right = (
            self._roots[self.member_of_row[rows]] for rows in (left_rows, right_rows)
        )
        left, right = np.nonzero(adjacency & (left[:, None] != right))
        self.link(left_rows[left], right_rows[right])
