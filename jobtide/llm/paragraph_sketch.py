"""Document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph's digest is inserted into three cells, which store a count, a sum of digests and a
sum of checksums (Goodrich and Mitzenmacher, 2011). Subtracting two tables cancels the shared
paragraphs, regardless of document length. The difference is decoded by peeling: a digest is
recovered from a pure cell (one holding a single digest) and removed from its other cells, which may
become pure in turn. If peeling stalls, the table was too small.

A paragraph is a non-blank line stripped of surrounding ASCII whitespace. Long lines are split at
the first sentence boundary after ``PARAGRAPH_BYTES``, so that an edit does not invalidate the whole
line. Duplicate paragraphs are counted and order is ignored. A null text has no paragraphs. These
column functions operate per row, so ids, duplicate rows and other columns have no effect. Memory
use is linear in the size of a row's texts.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, unbase64
from xxhash import xxh3_64_intdigest

from jobtide.llm.tasks import (
    byte_lengths,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    make_text_udf,
    text_of,
)

CELLS = 24
CELLS_PER_DIGEST = 3
PARAGRAPH_BYTES = 200

_SENTENCE_END = re.compile(rb"[.!?] ")
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u8")])
_CHANGES_SCHEMA = "likeness double, removed array<long>, added array<long>"


@dataclass(frozen=True)
class _Digests:
    """Parallel arrays of row indices, digests and signs (1 to insert, -1 to delete)."""

    rows: np.ndarray
    values: np.ndarray
    signs: np.ndarray

    def of_rows(self, row_mask: np.ndarray) -> "_Digests":
        """Return the digests of the rows selected by ``row_mask``, reindexing those rows from 0."""
        digest_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return _Digests(
            new_indices[self.rows[digest_mask]],
            self.values[digest_mask],
            self.signs[digest_mask],
        )

    def lists(self, sign: int, row_count: int) -> pa.Array:
        """Return each row's sorted list of digests with the given sign."""
        rows = self.rows[self.signs == sign]
        values = self.values[self.signs == sign].view(np.int64)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=row_count))
        return pa.ListArray.from_arrays(offsets, values[np.lexsort((values, rows))])


def paragraph_digests(text: Column | str) -> Column:
    """Return each paragraph's digest in order, for mapping reported changes back to the text."""

    def compute_digests(texts: pa.Array) -> pa.Array:
        digests = _hash_paragraphs(texts)
        offsets = lengths_to_offsets(np.bincount(digests.rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, digests.values.view(np.int64))

    return make_text_udf(compute_digests, "array<long>")(text_of(text))


def fingerprint(text: Column | str, cells: int = CELLS) -> Column:
    """Return the full text's base64-encoded IBLT, which can recover about ``cells / 2`` changes."""
    _validate_cell_count(cells)

    def sketch_paragraphs(texts: pa.Array) -> pa.Array:
        return _encode_tables(
            _build_sketches(_hash_paragraphs(texts), len(texts), cells)
        )

    return make_text_udf(sketch_paragraphs, "string")(text_of(text))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two fingerprints without reading the original texts.

    Returns a struct of ``likeness`` and the ``removed`` and ``added`` digests. ``likeness`` is the
    Jaccard similarity of the paragraphs, or 1 if neither text has any. The struct is null if there
    are too many changes to decode or the fingerprints differ in size. A null fingerprint is treated
    as that of an empty text.
    """

    def subtract_and_peel(*serialized: pa.Array) -> pa.Array:
        lengths = np.stack([byte_lengths(side) for side in serialized])
        sizes = lengths.max(axis=0).clip(CELLS_PER_DIGEST * _CELL_DTYPE.itemsize)
        has_size_mismatch = ((lengths != sizes) & (lengths > 0)).any(axis=0)
        results = []
        for size in np.unique(sizes):
            old_tables, new_tables = (
                _decode_tables(side.filter(sizes == size), size) for side in serialized
            )
            changes, is_decoded = _peel(_subtract_tables(old_tables, new_tables))
            fields = _summarize_changes(changes, old_tables)
            is_null = ~is_decoded | has_size_mismatch[sizes == size]
            results.append(
                pa.StructArray.from_arrays(
                    fields.values(), list(fields), mask=pa.array(is_null)
                )
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(sizes, kind="stable"))
        )

    tables = (coalesce(unbase64(side), lit(b"")) for side in (old, new))
    return make_text_udf(subtract_and_peel, _CHANGES_SCHEMA)(*tables)


def compare_versions(
    old: Column | str,
    new: Column | str,
    cells: int = CELLS,
    others: Sequence[Column | str] = (),
) -> Column:
    """Diff two texts, doubling the table size until peeling succeeds.

    Returns a non-null struct with the fields of :func:`compare_fingerprints`, plus
    ``old_fingerprint`` and ``new_fingerprint`` at the requested size and the number of ``cells``
    needed to decode. If the tables were resized, ``old_enlarged`` and ``new_enlarged`` hold the
    final fingerprints. ``others`` holds the similarity of the old text to each additional text,
    computed without rehashing the old text.
    """
    _validate_cell_count(cells)

    def compare_texts(
        old_texts: pa.Array, new_texts: pa.Array, *other_texts: pa.Array
    ) -> pa.Array:
        row_count = len(old_texts)
        old_digests = _hash_paragraphs(old_texts)
        new_digests = _hash_paragraphs(new_texts)
        old_tables = _build_sketches(old_digests, row_count, cells)
        new_tables = _build_sketches(new_digests, row_count, cells)
        changes, sizes = _reconcile(
            [old_digests, new_digests], [old_tables, new_tables]
        )
        similarities = np.empty((row_count, len(other_texts)))
        for column, other_digests in zip(
            similarities.T, map(_hash_paragraphs, other_texts)
        ):
            other_changes, _ = _reconcile(
                [old_digests, other_digests],
                [old_tables, _build_sketches(other_digests, row_count, cells)],
            )
            column[:] = _jaccard_similarity(other_changes, old_tables)
        fields = _summarize_changes(changes, old_tables) | {
            "old_fingerprint": _encode_tables(old_tables),
            "new_fingerprint": _encode_tables(new_tables),
            "cells": sizes,
            "old_enlarged": _resized_fingerprints(old_digests, sizes, cells),
            "new_enlarged": _resized_fingerprints(new_digests, sizes, cells),
            "others": pa.ListArray.from_arrays(
                np.arange(row_count + 1) * len(other_texts), similarities.ravel()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = (
        f"{_CHANGES_SCHEMA}, old_fingerprint string, new_fingerprint string, cells long, "
        "old_enlarged string, new_enlarged string, others array<double>"
    )
    return make_text_udf(compare_texts, schema)(*map(text_of, (old, new, *others)))


def _reconcile(
    sides: list[_Digests], tables: list[np.ndarray]
) -> tuple[_Digests, np.ndarray]:
    """Return the diff and each row's final cell count, doubling ``tables`` until they decode."""
    pending, sizes, decoded = np.arange(len(tables[0])), np.full(*tables[0].shape), []
    while True:
        changes, is_decoded = _peel(_subtract_tables(*tables))
        decoded.append((pending[changes.rows], changes.values, changes.signs))
        if not (pending := pending[~is_decoded]).size:
            return _Digests(*map(np.concatenate, zip(*decoded))), sizes
        sizes[pending] *= 2
        sides = [side.of_rows(~is_decoded) for side in sides]
        tables = [
            _build_sketches(side, len(pending), int(sizes[pending[0]]))
            for side in sides
        ]


def _resized_fingerprints(digests: _Digests, sizes: np.ndarray, cells: int) -> pa.Array:
    """Return each row's fingerprint at its final size, or null if that size is still ``cells``."""
    fingerprints = np.full(len(sizes), None)
    for size in np.unique(sizes[sizes > cells]).tolist():
        row_mask = sizes == size
        fingerprints[row_mask] = _encode_tables(
            _build_sketches(digests.of_rows(row_mask), row_mask.sum(), size)
        ).to_pylist()
    return pa.array(fingerprints, pa.string())


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % CELLS_PER_DIGEST:
        raise ValueError(
            f"The number of cells must be a positive multiple of {CELLS_PER_DIGEST}."
        )


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    for line in map(bytes.strip, text.split(b"\n")):
        start = 0
        while boundary := _SENTENCE_END.search(line, start + PARAGRAPH_BYTES):
            yield line[start : boundary.end() - 1]
            start = boundary.end()
        if line:
            yield line[start:]


def _hash_paragraphs(texts: pa.Array) -> _Digests:
    """Hash paragraphs, seeding by occurrence number because duplicate digests cannot be peeled."""
    values, offsets = [], [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        occurrences = {}
        for paragraph in _split_paragraphs(text):
            occurrences[paragraph] = seed = occurrences.get(paragraph, -1) + 1
            values.append(xxh3_64_intdigest(paragraph, seed))
        offsets.append(len(values))
    rows = offsets_to_segment_ids(np.array(offsets))
    return _Digests(rows, np.array(values, np.uint64), np.ones(len(rows), np.int32))


def _build_sketches(digests: _Digests, row_count: int, cells: int) -> np.ndarray:
    tables = np.zeros((row_count, cells), _CELL_DTYPE)
    _insert_digests(tables, digests)
    return tables


def _insert_digests(tables: np.ndarray, digests: _Digests) -> np.ndarray:
    """Add each digest to one cell per subtable of its row, and return those cells' flat indices."""
    cells = tables.shape[1]
    flat_cells = tables.reshape(-1)
    subtable_size = cells // CELLS_PER_DIGEST
    subtable_ids = np.arange(CELLS_PER_DIGEST, dtype=np.uint64)[:, None]
    cell_indices = (
        subtable_ids * subtable_size
        + splitmix64(digests.values + cells + subtable_ids) % subtable_size
    )
    flat_indices = (digests.rows * cells + cell_indices.view(np.int64)).ravel()
    signs = digests.signs.astype(np.uint64)
    deltas = (digests.signs, signs * digests.values, signs * splitmix64(digests.values))
    for field, delta in zip(_CELL_DTYPE.names, deltas):
        np.add.at(flat_cells[field], flat_indices, np.tile(delta, CELLS_PER_DIGEST))
    return flat_indices


def _subtract_tables(old_tables: np.ndarray, new_tables: np.ndarray) -> np.ndarray:
    difference = np.empty_like(old_tables)
    for field in _CELL_DTYPE.names:
        difference[field] = old_tables[field] - new_tables[field]
    return difference


def _peel(tables: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Peel in place, returning the digests of fully decoded tables and a mask of those tables."""
    flat_cells = tables.reshape(-1)
    candidates = np.arange(len(flat_cells))
    peeled = []
    while True:
        singletons = candidates[np.abs(flat_cells["count"][candidates]) == 1]
        signs = flat_cells["count"][singletons]
        values, checksums = (
            flat_cells[name][singletons] * signs.astype(np.uint64)
            for name in _CELL_DTYPE.names[1:]
        )
        rows = singletons // tables.shape[1]
        pure = np.flatnonzero(checksums == splitmix64(values))
        # Deduplicate, since a digest may appear in several pure cells at once.
        pure = pure[
            np.unique(values[pure] + rows[pure].view(np.uint64), return_index=True)[1]
        ]
        peeled.append((rows[pure], values[pure], signs[pure]))
        if not pure.size:
            break
        candidates = _insert_digests(
            tables, _Digests(rows[pure], values[pure], -signs[pure])
        )
    is_decoded = ~tables.view(np.uint8).any(axis=1)
    rows, values, signs = map(np.concatenate, zip(*peeled))
    digest_mask = is_decoded[rows]
    return (
        _Digests(rows[digest_mask], values[digest_mask], signs[digest_mask]),
        is_decoded,
    )


def _summarize_changes(changes: _Digests, old_tables: np.ndarray) -> dict:
    removed = changes.lists(1, len(old_tables))
    added = changes.lists(-1, len(old_tables))
    return {
        "likeness": _jaccard_similarity(changes, old_tables),
        "removed": removed,
        "added": added,
    }


def _jaccard_similarity(changes: _Digests, old_tables: np.ndarray) -> np.ndarray:
    removed, added = (
        np.bincount(changes.rows[changes.signs == sign], minlength=len(old_tables))
        for sign in (1, -1)
    )
    old_size = old_tables["count"].sum(axis=1) // CELLS_PER_DIGEST
    union_size = old_size + added
    return np.where(
        union_size > 0, (old_size - removed) / np.maximum(union_size, 1), 1.0
    )


def _decode_tables(serialized: pa.Array, size: int) -> np.ndarray:
    """Deserialize tables of ``size`` bytes, substituting an empty table on a size mismatch."""
    tables = (
        table if len(table) == size else bytes(size) for table in serialized.to_pylist()
    )
    return np.frombuffer(b"".join(tables), _CELL_DTYPE).reshape(len(serialized), -1)


def _encode_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table) for table in tables.view(np.uint8)], pa.string()
    )
