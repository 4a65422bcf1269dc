"""Exact word counts for a corpus, without shuffling one row per word per task.

Each task counts a slice of texts, hash-partitions the distinct words into buckets, and emits one
row of words and counts per bucket. Each reducer therefore aggregates only its part of the
vocabulary, and receives a frequent word only once per slice.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from jobtide.llm.tasks import (
    binary_rows,
    flatten_bytes,
    lengths_to_offsets,
    release_memory,
    iter_slices,
)

COUNT_BATCH_BYTES = 16 << 20

# Distinct words, which must not contain newlines, and a count matrix with one row per word.
WordCounts = tuple[pa.Array, np.ndarray]


def aggregate_word_counts(
    texts: DataFrame,
    num_buckets: int,
    count_fn: Callable[[pa.Array], WordCounts],
    finalize_fn: Callable[[pa.Array, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum ``count_fn`` over slices of non-null ``text`` and apply ``finalize_fn`` to the totals.

    Each word is passed to ``finalize_fn`` exactly once. ``num_buckets`` should scale with the
    corpus size and does not affect the counts.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"], COUNT_BATCH_BYTES):
                yield _serialize_counts(*count_fn(text_slice), num_buckets)
            release_memory()

    def reduce_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[WordCounts] = []
        for batch in batches:
            totals = [_merge_counts([*totals, _deserialize_counts(batch)])]
        yield from (finalize_fn(*counts) for counts in totals)
        release_memory()

    partial_counts = texts.select("text").mapInArrow(
        count_words, "bucket long, words string, uses binary"
    )
    return partial_counts.repartition(num_buckets, "bucket").mapInArrow(
        reduce_counts, schema
    )


def _serialize_counts(
    words: pa.Array, counts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(bucket_sizes)
    words_by_bucket = pa.ListArray.from_arrays(
        offsets, words.take(order).cast(pa.string())
    )
    flat_counts = counts.astype(np.uint32, order="C").take(order, 0).ravel()
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int64),
            "words": pc.binary_join(words_by_bucket, "\n"),
            "uses": binary_rows(flat_counts, offsets * counts.shape[1]),
        }
    )


def _deserialize_counts(batch: pa.RecordBatch) -> WordCounts:
    words = pc.split_pattern(batch["words"], "\n").flatten()
    return words, flatten_bytes(batch["uses"])[0].view(np.uint32).reshape(
        len(words), -1
    )


def _merge_counts(partial_counts: list[WordCounts]) -> WordCounts:
    words, counts = zip(*partial_counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    sums = [np.bincount(word_ids, column) for column in np.concatenate(counts).T]
    return encoded.dictionary, np.array(sums, np.int64).T
