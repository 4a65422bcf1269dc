"""Pack documents into training sequences using the minimum bin slack heuristic.

Planning uses only the histogram of chunk lengths, which has at most ``capacity`` entries regardless
of corpus size. The plan lists packing patterns (multisets of lengths) and how many sequences use
each. Chunks are then assigned to slots by their rank among chunks of the same length.

If even the best pattern leaves too much slack, an extra chunk is split to fill it. The remainders
form a new histogram, with at most half as many chunks, which is planned in the same way.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    xxhash64,
)

from jobtide.llm.tasks import (
    binary_rows,
    byte_lengths,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
    broadcast_model,
    slice_bounds,
    text_of,
)
from jobtide.llm.tokenizing import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from jobtide.sources.scratch import materialize

# Chunks of each length are ranked in salted groups: at most this many, plus one per length.
_MAX_RANK_GROUPS = 200_000
_MIN_GROUP_PIECES = 256


def pack(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int, max_padding: float = 0.001
) -> DataFrame:
    """Tokenize each ``text`` and pack its chunks into sequences of ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (token ids as little-endian uint32). Sequences are numbered from 0 and
    filled contiguously from offset 0. The result does not depend on input partitioning.

    Documents longer than a sequence are split into chunks. A chunk is split further to fill a
    sequence whose padding fraction would otherwise exceed ``max_padding``. Set it to infinity to
    disable these extra splits.

    A null or empty text produces a chunk containing only the end token. Rows with null or duplicate
    document ids are packed normally. Other columns are ignored, and empty input gives empty output.
    Each task must fit the token ids of its longest text in memory.
    """
    chunks_df = materialize(_encode_and_split(docs, encoder, capacity))
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots = _plan_slots(histogram, capacity, max_padding)
    slots_df = docs.sparkSession.createDataFrame(slots)

    # Only these lengths can be split again. Handling the others separately avoids shuffling their
    # token ids unless the caller selects them.
    split_lengths = {slot["length"] for slot in slots.to_pylist() if slot["skipped"]}
    is_splittable = expr(f"length IN ({', '.join(map(str, [0, *split_lengths]))})")
    unsplit_df = _assign_slots(
        chunks_df.where(~is_splittable), histogram, slots_df, capacity
    ).drop("skipped")
    if not split_lengths:
        return unsplit_df
    slice_expr = f"substring(ids, int(skipped * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize}))"
    split_df = _assign_slots(
        chunks_df.where(is_splittable), histogram, slots_df, capacity
    ).withColumn("ids", expr(slice_expr))
    return unsplit_df.union(
        split_df.withColumn("ids_crc32", crc32("ids")).drop("skipped")
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``lengths`` and padded ``ids``."""
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_slack: float = math.inf
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, sequence count)`` pairs that cover every chunk in ``histogram``.

    Each pattern combines the longest remaining chunk with the best-fitting subset of the others,
    and repeats while enough chunks remain. If its slack exceeds ``max_slack``, a chunk of the most
    common remaining length is appended, which overflows the sequence.
    """
    remaining = dict(histogram)
    sorted_lengths = sorted(histogram)
    while sorted_lengths:
        longest, free_space = sorted_lengths[-1], capacity - sorted_lengths[-1]
        fitting_lengths = (
            sorted_lengths[i]
            for i in reversed(range(bisect_right(sorted_lengths, free_space)))
        )
        candidates = (
            (length, remaining[length] - (length == longest))
            for length in fitting_lengths
        )
        pattern = Counter([longest]) + solve_subset_sum(candidates, free_space)
        if capacity - sum(pattern.elements()) > max_slack:
            most_common = max(
                sorted_lengths, key=lambda length: remaining[length] - pattern[length]
            )
            if remaining[most_common] > pattern[most_common]:
                pattern[most_common] = pattern.pop(most_common, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield pattern, repeats


def solve_subset_sum(available: Iterable[tuple[int, int]], capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``sums`` is set if some subset sums to ``s``. Copies of each length are grouped
    into bundles of 1, 2, 4 and so on (binary splitting), which can represent any count.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in available:
        copies = min(copies, capacity // length)
        bundle_size = 1
        while copies:
            steps.append((length, bundle_size, sums))
            sums |= (sums << length * bundle_size) & capacity_mask
            copies -= bundle_size
            bundle_size = min(2 * bundle_size, copies)
        if sums >> capacity:
            break

    selected = Counter()
    target = sums.bit_length() - 1
    for length, bundle_size, prev_sums in reversed(steps):
        if not prev_sums >> target & 1:
            selected[length] += bundle_size
            target -= length * bundle_size
    return selected


def _encode_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slice_bounds(byte_lengths(batch["text"]), ENCODE_BYTES):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][begin:end])
                doc_tokens = np.diff(offsets)
                first_chunk = lengths_to_offsets(-(-doc_tokens // capacity))
                doc_indices = offsets_to_segment_ids(first_chunk)
                start = (
                    np.arange(len(doc_indices)) - first_chunk[doc_indices]
                ) * capacity
                bounds = np.append(offsets[doc_indices] + start, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(begin + doc_indices),
                        "start": start,
                        "length": np.diff(bounds),
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": binary_rows(ids, bounds),
                    }
                )
            release_memory()

    input_df = docs.select(col("doc_id").cast("long"), text_of("text").alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return input_df.mapInArrow(encode_batches, schema).withColumn(
        "ids_crc32", crc32("ids")
    )


class _PieceRun(NamedTuple):
    """A rank range of chunks of one ``length``, excluding their first ``skipped`` tokens."""

    length: int
    skipped: int
    first_rank: int
    end_rank: int


def _plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> pa.Table:
    """Build a lookup table of each run's position and the tokens ``taken`` per chunk there.

    A run's chunks are placed in rank order, ``uses`` per sequence, starting from
    ``first_position``, an offset into the concatenation of all sequences. The table size is
    logarithmic in the number of chunks.
    """
    runs = {
        length: deque([_PieceRun(length, 0, 0, count)])
        for length, count in histogram.items()
    }
    slots, sequence_count = [], 0
    while runs:
        pending = {
            size: sum(r.end_rank - r.first_rank for r in queue)
            for size, queue in runs.items()
        }
        remainders = defaultdict(deque)
        for pattern, repeats in plan_sequences(
            pending, capacity, max_padding * capacity
        ):
            # Defer the last chunks to the round of remainders if they cannot fill a sequence.
            is_deferred = (
                bool(remainders)
                and capacity - sum(pattern.elements()) > max_padding * capacity
            )
            free_space = 0 if is_deferred else capacity
            for size, uses, taken in _allocate_capacity(pattern, free_space):
                slot_index = 0
                position = (sequence_count + 1) * capacity - free_space
                for run in _take_runs(runs[size], uses * repeats):
                    if taken:
                        slots.append((*run, taken, uses, slot_index, position))
                    if taken < size:
                        remainders[size - taken].append(
                            run._replace(skipped=run.skipped + taken)
                        )
                    slot_index += run.end_rank - run.first_rank
                free_space -= uses * taken
            sequence_count += 0 if is_deferred else repeats
        runs = remainders
    columns = (*_PieceRun._fields, "taken", "uses", "first_turn", "first_position")
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns
    )


def _allocate_capacity(
    pattern: Counter, free_space: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(chunk size, chunk count, tokens allocated per chunk)`` in pattern order."""
    for size, count in pattern.items():
        full_count = min(count, free_space // size)
        free_space -= full_count * size
        yield from (
            (size, n, taken)
            for n, taken in ((full_count, size), (count - full_count, free_space))
            if n
        )


def _take_runs(runs: deque[_PieceRun], count: int) -> Iterator[_PieceRun]:
    while count:
        run = runs.popleft()
        end = min(run.first_rank + count, run.end_rank)
        if end < run.end_rank:
            runs.appendleft(run._replace(first_rank=end))
        count -= end - run.first_rank
        yield run._replace(end_rank=end)


def _assign_slots(
    chunks_df: DataFrame,
    histogram: Mapping[int, int],
    slots_df: DataFrame,
    capacity: int,
) -> DataFrame:
    """Rank chunks within each length, salting to avoid skew, and join them to their slots."""
    group_size = max(_MIN_GROUP_PIECES, sum(histogram.values()) / _MAX_RANK_GROUPS)
    group_counts = (
        math.ceil(histogram.get(length, 1) / group_size)
        for length in range(capacity + 1)
    )
    key_columns = ("doc_id", "start", "ids_crc32", "doc_tokens")
    salt_buckets = expr(f"array({', '.join(map(str, group_counts))})[int(length)]")
    salted_df = chunks_df.withColumn("salt", pmod(xxhash64(*key_columns), salt_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - col("count")).alias("before"))
    )
    group_window = Window.partitionBy("length", "salt").orderBy(*key_columns)
    return (
        salted_df.withColumn("number", row_number().over(group_window))
        .join(broadcast(rank_offsets_df), ["length", "salt"])
        .withColumn("rank", expr("before + number - 1"))
        .join(broadcast(slots_df), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn("turn", expr("rank - first_rank + first_turn"))
        .withColumn(
            "at",
            expr(f"first_position + turn DIV uses * {capacity} + turn % uses * taken"),
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "ids_crc32",
            "doc_tokens",
            f"at DIV {capacity} AS sequence_id",
            f"at % {capacity} AS offset",
            "ids",
            "skipped",
        )
    )
