"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is encoded as a unit vector of hashed character n-grams from its lower-cased words. Each
language's examples are clustered with spherical k-means, so different scripts and registers get
separate centroids. Short texts are always further from a centroid than long ones, so the rejection
threshold is based on the cosine similarity of that language's examples of the same length.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from jobtide.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    broadcast_model,
    iter_slices,
    make_text_udf,
    text_of,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16

_FEATURES = 1 << FEATURE_BITS
_CLUSTERING_PASSES = 10

# A slice of this size has few enough rows to pack a row index and a feature index into 32 bits.
_SLICE_BYTES = 256 << 10
_CHARACTERS_PER_BATCH = 1 << 20

# Centroids are stored sparse and densified for this many languages at once (256 KiB per centroid).
_LANGUAGES_PER_BLOCK = 32

_PROFILE_SCHEMA = """lang string, clusters long, cells array<int>, weights array<float>,
    sizes array<double>, cosines array<double>"""


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse row vectors in CSR format. ``sizes`` holds ``log1p`` of each text's n-gram count."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = np.empty((len(self.sizes), matrix.shape[1]), np.float32)
        for row, (start, end) in enumerate(zip(self.offsets, self.offsets[1:])):
            products[row] = self.weights[start:end] @ matrix.take(
                self.features[start:end], 0
            )
        return products

    def sums(self, assignments: np.ndarray, num_clusters: int) -> np.ndarray:
        """Sum the rows by cluster into a dense matrix with one column per cluster."""
        flat_indices = (
            self.features * num_clusters
            + assignments[offsets_to_segment_ids(self.offsets)]
        )
        return np.bincount(
            flat_indices, self.weights, _FEATURES * num_clusters
        ).reshape(-1, num_clusters)


class _Vectoriser:
    def __init__(self, idf: np.ndarray | None = None):
        self._idf = idf
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._is_letter = np.strings.isalpha(code_points.view("U1"))

    def count_grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a slice's sorted, distinct ``row << FEATURE_BITS | feature`` keys and counts."""
        padded_texts = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts), " " * MAX_NGRAM_LENGTH, ""
        )
        code_points = np.frombuffer(
            "".join(padded_texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        code_points = code_points * self._is_letter.take(code_points)
        row_prefixes = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
        row_prefixes = np.repeat(row_prefixes, pc.utf8_length(padded_texts).to_numpy())

        partial_counts = []
        for start in range(0, len(row_prefixes), _CHARACTERS_PER_BATCH):
            window = slice(start, start + _CHARACTERS_PER_BATCH + MAX_NGRAM_LENGTH - 1)
            partial_counts.append(
                np.unique(
                    _ngram_keys(code_points[window], row_prefixes[window]),
                    return_counts=True,
                )
            )
        if len(partial_counts) == 1:
            return partial_counts[0]
        keys, inverse_indices = np.unique(
            np.concatenate([keys for keys, _ in partial_counts]), return_inverse=True
        )
        return keys, np.bincount(
            inverse_indices, np.concatenate([counts for _, counts in partial_counts])
        )

    def vectors(self, texts: pa.Array) -> _SparseVectors:
        """Return L2-normalised TF-IDF vectors with sublinear term frequency."""
        lengths, features, counts = [], [], []
        for text_slice in iter_slices(texts, _SLICE_BYTES):
            keys, slice_counts = self.count_grams(text_slice)
            lengths.append(np.bincount(keys >> FEATURE_BITS, minlength=len(text_slice)))
            features.append((keys % _FEATURES).astype(np.intp))
            counts.append(slice_counts)
        lengths, features, counts = map(np.concatenate, (lengths, features, counts))
        offsets = lengths_to_offsets(lengths)
        weights = (1 + np.log(counts, dtype=np.float32)) * self._idf[features]
        weights /= np.repeat(np.sqrt(segment_sums(weights * weights, offsets)), lengths)
        return _SparseVectors(
            offsets, features, weights, np.log1p(segment_sums(counts, offsets))
        )


def _ngram_keys(code_points: np.ndarray, row_prefixes: np.ndarray) -> np.ndarray:
    """Return keys for within-word n-grams. A word boundary (zero) may only start or end an n-gram."""
    num_starts = max(len(code_points) - MAX_NGRAM_LENGTH + 1, 0)
    is_letter = code_points > 0
    hashes, keys = np.ones(num_starts, np.uint32), []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + num_starts]
        ) * 0x9E3779B1
        if offset < 2:
            in_word = is_letter[:num_starts] | is_letter[offset : offset + num_starts]
        else:
            in_word = in_word & is_letter[offset - 1 : offset - 1 + num_starts]
        keys.append(
            np.compress(
                in_word, row_prefixes[:num_starts] | hashes >> (32 - FEATURE_BITS)
            )
        )
    return np.concatenate(keys)


class _Centroids:
    def __init__(self, vectoriser: _Vectoriser, profiles: pa.Table):
        self._vectoriser = vectoriser
        self._names = pa.array([*profiles["lang"].to_pylist(), UNDETERMINED])
        self._profiles = profiles
        self._usual = list(
            zip(profiles["sizes"].to_pylist(), profiles["cosines"].to_pylist())
        )

    def classify(self, texts: pa.Array, tolerance: float) -> pa.Array:
        vectors = self._vectoriser.vectors(texts)
        predicted_ids = np.full(len(texts), len(self._usual))
        scores = np.zeros(len(texts))
        expected_scores = np.zeros(len(texts))
        if self._usual:
            block_starts = range(0, len(self._usual), _LANGUAGES_PER_BLOCK)
            cosines = np.hstack(
                [
                    self._best_cosines(vectors, block_start)
                    for block_start in block_starts
                ]
            )
            scores = cosines.max(axis=1).clip(0, 1).astype(float)
            nearest_ids = cosines.argmax(axis=1)
            predicted_ids = np.where(vectors.sizes > 0, nearest_ids, predicted_ids)
            for language_id in np.unique(nearest_ids):
                mask = nearest_ids == language_id
                expected_scores[mask] = np.interp(
                    vectors.sizes[mask], *self._usual[language_id]
                )
        rejected = (vectors.sizes == 0) | (scores < (1 - tolerance) * expected_scores)
        return pa.StructArray.from_arrays(
            [self._names.take(predicted_ids), scores, rejected],
            ["lang_pred", "score", "rejected"],
        )

    def _best_cosines(self, vectors: _SparseVectors, block_start: int) -> np.ndarray:
        """Return the cosine similarity to the nearest centroid of each language in a block."""
        block = self._profiles.slice(block_start, _LANGUAGES_PER_BLOCK)
        offsets = lengths_to_offsets(block["clusters"].to_numpy())
        centroids = np.zeros((_FEATURES, offsets[-1]), np.float32)
        for start, end, flat_indices, weights in zip(
            offsets, offsets[1:], block["cells"], block["weights"]
        ):
            feature_idx, cluster_idx = np.divmod(
                flat_indices.values.to_numpy(), end - start
            )
            centroids[feature_idx, start + cluster_idx] = weights.values.to_numpy()
        return np.maximum.reduceat(vectors.times(centroids), offsets[:-1], axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language classifier. Each centroid uses eight bytes per distinct n-gram in its examples."""

    centroids: Broadcast

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        centroids_per_language: int = 4,
        sample_per_language: int = 2_000,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Document frequencies use all such rows, including duplicates. Centroids are fitted on at
        most ``sample_per_language`` distinct, untruncated texts, sampled by hash. Any number of
        languages is supported, as is empty input. A task needs memory of about twenty times the
        size of its longest text.
        """
        labelled_df = docs_df.select(
            col("lang").cast("string"), text_of("text").alias("text")
        )
        labelled_df = labelled_df.where(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        language_stats = (
            labelled_df.groupBy("lang")
            .agg(count("*").alias("rows"), approx_count_distinct("text").alias("texts"))
            .collect()
        )
        vectoriser = _Vectoriser(
            _idf(labelled_df, sum(stats.rows for stats in language_stats))
        )

        def fit_language(sample: pa.Table) -> pa.Table:
            texts = sample.sort_by("lot")["text"][:sample_per_language].combine_chunks()
            profile = _build_language_profile(
                vectoriser.vectors(texts), centroids_per_language
            )
            return pa.table({"lang": sample["lang"][:1], **profile})

        # Oversample slightly; each task truncates its sample to the limit.
        fractions = [
            (stats.lang, 1.2 * sample_per_language / stats.texts)
            for stats in language_stats
        ]
        fraction_by_lang = create_map(
            *(lit(value) for pair in fractions for value in pair)
        )
        profiles = (
            labelled_df.withColumn(
                "lot", shiftrightunsigned(xxhash64("text"), 11) / 2**53
            )
            .where(
                col("lot") < fraction_by_lang.cast("map<string, double>")[col("lang")]
            )
            .distinct()
            .groupBy("lang")
            .applyInArrow(fit_language, _PROFILE_SCHEMA)
            .toArrow()
            .sort_by("lang")
        )
        return cls(
            broadcast_model(docs_df.sparkSession, _Centroids(vectoriser, profiles))
        )

    def identify(self, text_col: Column | str, tolerance: float = 0.5) -> Column:
        """Classify each full text into a struct of ``lang_pred``, cosine ``score`` and ``rejected``.

        A text is rejected if its score is below the expected score by more than the fraction
        ``tolerance``, but its prediction is still the nearest language. Ties go to the language
        that sorts first. Null texts and texts without letters are ``und`` with score 0 and are
        rejected. With no training data, all other texts are also ``und``, but are not rejected.
        """
        centroids = self.centroids

        def predict_language(texts: pa.Array) -> pa.Array:
            return centroids.value.classify(texts, tolerance)

        result_schema = "lang_pred string, score double, rejected boolean"
        return make_text_udf(predict_language, result_schema)(text_of(text_col))

    def drop_rejected(self, docs_df: DataFrame, tolerance: float = 0.5) -> DataFrame:
        """Drop rows whose ``text`` is rejected, preserving all columns and duplicate rows."""
        return docs_df.where(~self.identify("text", tolerance)["rejected"])


def _idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectoriser = _Vectoriser()
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                keys, _ = vectoriser.count_grams(texts)
                doc_freqs += np.bincount(keys % _FEATURES, minlength=_FEATURES)
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "documents": doc_freqs[seen_features]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _build_language_profile(
    vectors: _SparseVectors, max_centroids: int
) -> dict[str, list]:
    """Fit one language's centroids and compute the median cosine similarity per text size bucket."""
    row_idx = np.arange(len(vectors.sizes))
    num_clusters = min(max_centroids, len(row_idx) // 8 + 1)
    next_assignments = row_idx % num_clusters
    for _ in range(_CLUSTERING_PASSES):
        assignments = next_assignments
        cluster_sums = vectors.sums(next_assignments, num_clusters)
        norms = np.linalg.norm(cluster_sums, axis=0).clip(1e-9)
        centroids = (cluster_sums / norms).astype(np.float32)
        cosines = vectors.times(centroids)
        next_assignments = cosines.argmax(axis=1)

    # Use leave-one-out similarity, since each example biases its own centroid towards itself.
    dot_products = cosines[row_idx, assignments] * norms[assignments]
    assigned_norms = norms[assignments]
    leave_one_out_cosines = (dot_products - 1) / np.sqrt(
        (assigned_norms**2 - 2 * dot_products + 1).clip(1)
    )
    bucket_masks = [
        vectors.sizes.round() == bucket for bucket in np.unique(vectors.sizes.round())
    ]
    return {
        "clusters": [num_clusters],
        "cells": [np.flatnonzero(centroids).astype(np.int32)],
        "weights": [centroids[centroids != 0]],
        "sizes": [
            np.array([0, *(np.median(vectors.sizes[mask]) for mask in bucket_masks)])
        ],
        "cosines": [
            np.array(
                [0, *(np.median(leave_one_out_cosines[mask]) for mask in bucket_masks)]
            )
        ],
    }
