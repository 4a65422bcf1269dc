"""SentencePiece byte-pair encoding (BPE) with seeded BPE-dropout (Provilkov et al., 2020).

Adjacent symbols that would form a piece are merge candidates in a priority queue, ordered by best
score and then leftmost position. A candidate is dropped if a hash of the seed, the row's key and its
position in the text falls below the dropout rate. A row's ids are therefore independent of
partitioning and retries, and a different seed gives a different segmentation. Without dropout the
ids match SentencePiece's.

No merge can span two characters that are never adjacent within a piece. Splitting at these
boundaries gives segments with independent queues, which a task processes in vectorized steps of one
candidate per segment.
"""

import heapq
import sys
from array import array
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from jobtide.llm.tasks import (
    LOW_64_BITS,
    binary_rows,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
    broadcast_model,
    slice_bounds,
    make_text_udf,
    text_of,
)

_SPACE_MARK = "▁"
_PROBE_TEXT = " Two  spaces,\ta ﬁne Ünicode 42\n中 🦜 "

# Upper bounds of the segment length buckets. Longer segments are merged one by one with a heap.
_WIDTHS = (4, 8, 16, 64)
_POSITION_BITS = 6
_NO_CANDIDATE = np.iinfo(np.int32).max

_SLICE_BYTES = 1 << 20
_IDS_PER_BATCH = 1 << 20


class PieceCodec:
    """Column functions for a SentencePiece model, which is loaded on the driver and broadcast.

    The model must use BPE with byte fallback, and must not normalise text.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        processor = SentencePieceProcessor(model_file=model_path)
        tables = _PieceTables(processor)
        ids = tables.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0.0)
        if ids[0].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(f"{model_path} is not a lossless byte-pair model.")
        self._pieces = broadcast_model(spark, tables)

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode a whole text as token ids. A null or empty text gives an empty array.

        Rows with the same text and key get the same ids, including when the key is null. A literal
        U+2581 is encoded with byte fallback, because SentencePiece would turn it into a space.
        """
        return self._apply(_PieceTables.encode, "array<int>", text, key, dropout, seed)

    def encode_and_verify(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and a ``round_trip`` flag.

        The flag is true if the ids decode back to the text. Selecting both the ids and their
        decoding instead would make Spark encode each text twice.
        """
        schema = "ids array<int>, round_trip boolean"
        return self._apply(
            _PieceTables.encode_and_verify, schema, text, key, dropout, seed
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping nulls, control ids and unknown ids.

        Invalid UTF-8, which :meth:`encode` never produces, is replaced with U+FFFD.
        """
        tables_bc = self._pieces

        @arrow_udf("binary")
        def decode_pieces(rows: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    tables_bc.value.decode(
                        rows[start:end].flatten(),
                        lengths_to_offsets(lengths[start:end]),
                    )
                    for start, end in slice_bounds(lengths, _IDS_PER_BATCH)
                ]
            )

        return make_valid_utf8(decode_pieces(ids).cast("string"))

    def _apply(
        self,
        method: Callable[..., pa.Array],
        result_type: str,
        text: Column | str,
        key: Column | str,
        dropout: float,
        seed: int,
    ) -> Column:
        if not 0 <= dropout <= 1:
            raise ValueError("The dropout rate must be from 0 to 1.")
        tables_bc = self._pieces

        def encode_pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
            return method(
                tables_bc.value, texts, keys.to_numpy().view(np.uint64), dropout
            )

        encode_udf = make_text_udf(encode_pieces, result_type, _SLICE_BYTES)
        return encode_udf(text_of(text), xxhash64(lit(seed), key))


class _PieceTables:
    """Lookup tables for a BPE model. The id ``size`` marks out-of-vocabulary characters."""

    def __init__(self, processor: SentencePieceProcessor):
        self.size = processor.vocab_size()
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._of_byte = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._of_character = np.full(sys.maxunicode + 1, self.size, np.int32)
        piece_bytes = [b""] * (self.size + 1)
        merges = {}
        adjacent_pairs = set()
        for byte, piece_id in enumerate(self._of_byte):
            piece_bytes[piece_id] = bytes([byte])
        for piece, piece_id in ids.items():
            piece_bytes[piece_id] = piece.encode()
            if len(piece) == 1:
                self._of_character[ord(piece)] = piece_id
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in ids and right in ids:
                    merges[self.pair(ids[left], ids[right])] = piece_id
                    adjacent_pairs.add(
                        self.pair(ids.get(left[-1], 0), ids.get(right[0], 0))
                    )
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._neighbours = pd.Index(sorted(adjacent_pairs))

        # Looking up a pair with no merge rule gives index -1, so each table ends with a sentinel.
        self.merges = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), -1])
        scores = [-processor.get_score(piece_id) for piece_id in merges.values()]
        ranks = np.unique(scores, return_inverse=True)[1]
        self.priority = np.append(ranks << _POSITION_BITS, _NO_CANDIDATE).astype(
            np.int32
        )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Pack two ids into a single integer key."""
        return left * (self.size + 1) + right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode texts as id lists. As in SentencePiece, non-empty texts get a leading space."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        characters = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
        symbols = self._of_character.take(characters).astype(np.int64)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(self.pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)
        row_salts = keys - offsets[:-1].view(np.uint64)
        salts = np.repeat(
            row_salts, np.diff(np.searchsorted(bounds, offsets))
        ) + starts.view(np.uint64)

        for prev_width, width in pairwise((1, *_WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if bucket.size:
                _merge_vectorized(
                    self,
                    symbols,
                    starts[bucket],
                    lengths[bucket],
                    salts[bucket],
                    dropout,
                )
        for i in np.flatnonzero(lengths > _WIDTHS[-1]):
            _merge_by_heap(
                self, symbols[bounds[i] : bounds[i + 1]], int(salts[i]), dropout
            )
        return self._spell_out(symbols, characters, offsets)

    def encode_and_verify(
        self, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode texts and flag whether each id list decodes back to the original bytes."""
        ids = self.encode(texts, keys, dropout)
        decoded = self.decode(ids.flatten(), ids.offsets.to_numpy())
        round_trips = pc.equal(decoded, texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trip"])

    def decode(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes and strip the leading space."""
        ids = ids.fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, byte_offsets = flatten_bytes(self._spellings.take(lookup_ids))
        rows = binary_rows(data, byte_offsets[offsets])
        return pc.if_else(
            pc.starts_with(rows, " "), pc.binary_replace_slice(rows, 0, 1, b""), rows
        )

    def _spell_out(
        self, symbols: np.ndarray, characters: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Build id lists from the remaining symbols, with byte fallback for unknown characters."""
        positions = np.flatnonzero(symbols >= 0)
        ids = symbols[positions].astype(np.int32)
        unknown = np.flatnonzero(ids == self.size)
        code_points = characters[positions[unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[unknown] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(ids, widths)
        fallback_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self.size] = self._of_byte[np.frombuffer(fallback_bytes, np.uint8)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(positions, offsets)], ids
        )


def _should_merge(
    salted_pos: np.ndarray | int, length: np.ndarray | int, dropout: float
) -> np.ndarray | bool:
    """Return whether a merge survives dropout, given its unsigned salted position and length."""
    return splitmix64(salted_pos + (length << 40) & LOW_64_BITS) >> 32 >= round(
        dropout * 2**32
    )


def _merge_vectorized(
    tables: _PieceTables,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    salts: np.ndarray,
    dropout: float,
) -> None:
    """Apply BPE merges in place to many short segments at once. Consumed symbols become -1.

    The working arrays are flattened matrices with one row per position and one column per segment.
    """
    n_segments, width = len(starts), lengths.max()
    candidates = np.full(width * n_segments, _NO_CANDIDATE, np.int32)
    next_pos = np.repeat(np.arange(1, width + 1, dtype=np.int8), n_segments)
    prev_pos = np.repeat(np.arange(-1, width, dtype=np.int8), n_segments)
    merged_ids = np.empty(width * n_segments, np.int32)

    def update_candidates(
        segment: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        start = starts[segment]
        cell = left * n_segments + segment
        merge_idx = tables.merges.get_indexer(
            tables.pair(symbols[start + left], symbols[start + right])
        )
        candidates[cell], merged_ids[cell] = (
            tables.priority[merge_idx] | left,
            tables.merged[merge_idx],
        )

    for pos in range(width - 1):
        update_candidates(np.flatnonzero(lengths > pos + 1), pos, pos + 1)
    while True:
        best = candidates.reshape(width, n_segments).min(axis=0)
        segment = np.flatnonzero(best != _NO_CANDIDATE)
        if not segment.size:
            return
        left = (best[segment] & (1 << _POSITION_BITS) - 1).astype(np.int64)
        cell = left * n_segments + segment
        candidates[cell] = _NO_CANDIDATE
        right = next_pos[cell].astype(np.int64)
        end = next_pos[right * n_segments + segment].astype(np.int64)

        salted_pos = salts[segment] + left.view(np.uint64)
        length = (end - left).view(np.uint64)
        accepted = np.flatnonzero(_should_merge(salted_pos, length, dropout))
        segment, cell, left, right, end = (
            arr[accepted] for arr in (segment, cell, left, right, end)
        )
        start = starts[segment]
        symbols[start + left], symbols[start + right] = merged_ids[cell], -1
        candidates[right * n_segments + segment] = _NO_CANDIDATE
        next_pos[cell], prev_pos[end * n_segments + segment] = end, left
        interior = np.flatnonzero(left > 0)
        update_candidates(
            segment[interior], prev_pos[cell[interior]].astype(np.int64), left[interior]
        )
        interior = np.flatnonzero(end < lengths[segment])
        update_candidates(segment[interior], left[interior], end[interior])


def _merge_by_heap(
    tables: _PieceTables, segment: np.ndarray, salt: int, dropout: float
) -> None:
    """Apply BPE merges to one long segment, with the same result as :func:`_merge_vectorized`.

    To save memory, each candidate's priority, start and end are packed into a single integer.
    """
    symbols = memoryview(segment)
    size = len(segment)
    heap = []
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))

    @cache
    def lookup_merge(left_id: int, right_id: int) -> tuple[int, int]:
        (merge_idx,) = tables.merges.get_indexer([tables.pair(left_id, right_id)])
        return int(tables.priority[merge_idx]), int(tables.merged[merge_idx])

    def push_candidate(left: int, right: int) -> None:
        if left >= 0 and right < size:
            priority, merged_id = lookup_merge(symbols[left], symbols[right])
            if merged_id >= 0:
                heapq.heappush(
                    heap, (priority * size + left) * size + next_pos[right] - 1
                )

    for pos in range(size - 1):
        push_candidate(pos, pos + 1)
    while heap:
        candidate = heapq.heappop(heap)
        left, end = candidate // size % size, candidate % size + 1
        right = next_pos[left]
        is_current = symbols[left] >= 0 and next_pos[right] == end
        if is_current and _should_merge(salt + left, end - left, dropout):
            symbols[left], symbols[right] = (
                lookup_merge(symbols[left], symbols[right])[1],
                -1,
            )
            next_pos[left], prev_pos[end] = end, left
            push_candidate(prev_pos[left], left)
            push_candidate(left, end)
