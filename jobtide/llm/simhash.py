"""Near-duplicate detection using SimHash fingerprints and a grid range join on segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its segments.
Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming
distance. The axes are split into groups, and two points within distance ``d`` differ in at most
``d`` of them. They therefore share a unit cell in at least one of the grids that each omit ``d``
groups. Candidate pairs in a cell are filtered by Manhattan distance and then verified by Hamming
distance, so there are no false negatives or false positives.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from jobtide.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    make_text_udf,
    text_of,
)
from jobtide.llm.tiles import (
    BLOCK_ROWS,
    SpanningForest,
    iter_row_pairs,
    assign_tiles,
    map_tiles,
)
from jobtide.operators.graphs import connected_components
from jobtide.operators.joins import SizedTable, salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 17

# Shuffling a point into one more grid costs about as much as this many comparisons.
_COMPARISONS_PER_ENTRY = 50


def fingerprint(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_size`` words forms a single shingle. Null or blank text has fingerprint zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_hashes(texts, shingle_size)
        votes = np.empty((len(texts), BITS), np.int64)
        for bit in range(32):
            packed_counts = segment_sums((hashes >> bit) & (1 << 32 | 1), offsets)
            votes[:, bit], votes[:, bit + 32] = (
                packed_counts & 0xFFFFFFFF,
                packed_counts >> 32,
            )
        majority = 2 * votes > np.diff(offsets)[:, None]
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return make_text_udf(simhash, "long")(text_of(text))


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(texts)
    words, word_counts = words.cast(pa.binary()), np.diff(word_offsets)
    offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    shingle_rows = offsets_to_segment_ids(offsets)
    hashes = np.empty(len(shingle_rows), np.uint64)
    for start in range(0, len(shingle_rows), _SHINGLES_PER_BATCH):
        rows = shingle_rows[start : start + _SHINGLES_PER_BATCH]
        first_idx = start + np.arange(len(rows)) - offsets[rows] + word_offsets[rows]
        parts = (
            words.take(
                pa.array(
                    first_idx + step, mask=first_idx + step >= word_offsets[rows + 1]
                )
            )
            for step in range(shingle_size)
        )
        shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
        digests = map(
            xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
        )
        hashes[start : start + len(rows)] = np.fromiter(digests, np.uint64, len(rows))
    return hashes, offsets


def near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    The component ID is the smallest ``doc_id`` reachable through fingerprints within Hamming
    distance ``max_distance``. Null and blank texts have fingerprint zero and are matched normally.
    Duplicate rows are preserved. Rows with a null ID are matched but never supply the component ID,
    so it is null only if all IDs in the component are null. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_size).alias("fingerprint")
    )
    with scratch_folder(docs.sparkSession, "simhash") as scratch_dir:
        return materialize(
            label_components(
                materialize(fingerprints, scratch_dir), max_distance, scratch_dir
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Null IDs sort last, and ties are broken by text
    hash. Among rows with the same ID and text, an arbitrary one is kept. Texts are not shuffled if
    the measured size of the dropped IDs is small enough to broadcast.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    components = near_duplicates(
        docs.withColumn("doc_id", row_key), shingle_size, max_distance
    )
    key_stats = components.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS is_kept"), expr("count(*) AS copies")
    )
    duplicate_keys = SizedTable(
        key_stats.where("NOT is_kept OR copies > 1").drop("copies")
    )
    keyed_df = docs.withColumn("doc_id", row_key)
    lookup_df = (
        broadcast(duplicate_keys.rows) if duplicate_keys.fits() else duplicate_keys.rows
    )
    result = keyed_df.join(lookup_df, "doc_id", "left_anti")
    tied_keys = lookup_df.where("is_kept")
    if not duplicate_keys.rows.where("is_kept").isEmpty():
        result = result.union(
            keyed_df.join(tied_keys, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return result.withColumn("doc_id", col("doc_id.doc_id")).to(
        docs.schema.toNullable()
    )


def label_components(
    fingerprints: DataFrame,
    max_distance: int,
    scratch_dir: Folder,
    segment_bits: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are collapsed into one point before the join. ``segment_bits`` and
    ``block_rows`` only affect performance: wider segments are less selective.
    """
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        scratch_dir,
    )
    edges = _spanning_links(points, max_distance, segment_bits, block_rows, scratch_dir)
    components = connected_components(edges, scratch_dir).toDF(
        "fingerprint", "component"
    )
    components = materialize(components.join(points, "fingerprint"), scratch_dir)
    min_doc_ids = components.groupBy("component").agg(F.min("first").alias("smallest"))
    component_ids = salted_join(components.drop("first"), min_doc_ids, "component")
    labels = points.join(component_ids, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(smallest, first) AS component_id"
    )
    return salted_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _spanning_links(
    points: DataFrame,
    max_distance: int,
    segment_bits: int,
    block_rows: int,
    scratch_dir: Folder,
) -> DataFrame:
    """Return a reduced edge set with the same connectivity as the full near-duplicate graph."""

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        embeddings, hashes = (
            batch[name].to_numpy().view(np.uint64) for name in ("point", "member")
        )
        forest = SpanningForest(batch)
        for left, right in iter_row_pairs(batch):
            in_range = (
                np.bitwise_count(embeddings[left] ^ embeddings[right]) <= max_distance
            )
            left, right = left[in_range], right[in_range]
            verified = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            forest.link(left[verified], right[verified])
        edges = pa.record_batch({"member": forest.members, "root": forest.roots})
        return edges.filter(forest.members != forest.roots)

    masks = ", ".join(
        f"{mask}L" for mask in grid_masks(points.count(), max_distance, segment_bits)
    )
    entries = (
        points.selectExpr(
            "fingerprint AS member", f"{_unary_embedding(segment_bits)} AS point"
        )
        .selectExpr("*", f"explode(array({masks})) AS grid")
        .selectExpr("xxhash64(grid, point & grid) AS bucket", "member", "point")
    )
    return map_tiles(
        assign_tiles(entries, scratch_dir, block_rows),
        find_edges,
        "member long, root long",
    )


def _unary_embedding(segment_bits: int) -> str:
    """Build SQL to unary-encode segment bit counts, so XOR and popcount give Manhattan distance."""
    return " | ".join(
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {shift}) & {2**segment_bits - 1}))"
        f" - 1, {shift})"
        for shift in range(0, BITS, segment_bits)
    )


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return a bitmask of the axes each grid retains. Larger inputs use more and finer grids."""
    if segment_bits not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "Segments must divide a fingerprint, and the distance cannot be negative."
        )
    num_axes = BITS // segment_bits
    axis_match_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = num_points * axis_match_prob ** (
            num_axes * (1 - max_distance / num_groups)
        )
        return math.comb(num_groups, max_distance) * (
            _COMPARISONS_PER_ENTRY + points_per_cell / 2
        )

    num_groups = min(
        range(max_distance + 2, num_axes + 1),
        key=estimate_cost,
        default=max_distance + 1,
    )
    bit_groups = np.arange(BITS) // segment_bits % num_groups
    masks = [
        ~np.isin(bit_groups, omitted)
        for omitted in combinations(range(num_groups), max_distance)
    ]
    return np.unique(np.packbits(masks, bitorder="little").view("<i8")).tolist()
