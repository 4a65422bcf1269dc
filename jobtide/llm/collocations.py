"""Two-pass collocation mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

Documents are hash-partitioned into shards. A phrase that meets the global support threshold must
meet the proportional local threshold in at least one shard. The first pass therefore finds all
locally frequent phrases, and the second computes exact corpus-wide counts for those candidates.

If the shard count reached the support threshold, every phrase would be locally frequent. The shard
count therefore stays fixed, and larger corpora scale by partitioning each shard's phrases across
more tasks by fingerprint. The first pass shuffles only fingerprints and pre-aggregated counts, so
no phrase becomes a hot key. Fingerprint collisions can add candidates but never drop them, and the
second pass groups by the actual words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from jobtide.functions.expressions import aliased_columns
from jobtide.llm.tasks import (
    SLICE_BYTES,
    binary_rows,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
    splitmix64,
    broadcast_model,
    slice_bounds,
    text_of,
)
from jobtide.operators.joins import lookup, salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

UNDETERMINED = "und"

# Both sets of bytes end a word. Phrase delimiters also end a segment; phrases never span segments.
_WORD_SEPARATORS = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_WORD_SEPARATORS + _PHRASE_DELIMITERS))
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))

# Target bytes of input text per fingerprint partition.
_PART_BYTES = 4 << 20
_PARTITIONS_PER_TASK = 8

_FILTER_BITS_PER_CANDIDATE = 16
_MAX_SIEVE_BITS = 1 << 28

# Number of partial top-k results merged by one task in each ranking round.
_RANKING_FAN_IN = 64

_LOW_32_BITS = 2**32 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Frequent phrase mining settings. ``shards`` affects only performance, not the results."""

    min_count: int = 100
    max_words: int = 5
    shards: int = 8


def find_collocations(
    docs: DataFrame, config: MiningConfig = MiningConfig(), subsumed_percent: int = 100
) -> DataFrame:
    """Find frequent multi-word phrases per ``lang``, each scored by its lowest-scoring split.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the left and right subphrase counts ``l``
    and ``r``, the language's total word count ``n``, and ``score``, computed exactly as
    ``floor(1000 a n / (l r))``. Ties go to the earliest split. A phrase is dropped if a longer
    frequent phrase containing it has at least ``subsumed_percent`` percent of its count. See
    :func:`frequent_phrases` for input handling.
    """
    counts = frequent_phrases(docs, config)
    totals = counts.where("phrase = ''").selectExpr("lang", "count AS n")
    split_expr = """stack(2,
        true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - words)
    ) AS (is_left, part)"""
    subphrases = (
        counts.selectExpr(
            "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
        )
        .where("words > 1")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr("lang", "phrase", "a", "cut", split_expr)
    )
    subphrase_counts = counts.selectExpr("lang", "phrase AS part", "count")
    subphrases = materialize(
        salted_join(subphrases, subphrase_counts, ["lang", "part"], "inner")
    )
    # Checking splits is enough: any subsumed phrase is also subsumed by a one-word extension.
    subsumed = subphrases.where(f"100 * a >= {subsumed_percent} * count")
    subsumed = subsumed.selectExpr("lang", "part AS phrase").distinct()
    as_decimal = "CAST({} AS DECIMAL(38, 0))".format
    return (
        subphrases.groupBy("lang", "phrase", "a", "cut")
        .agg(
            *aliased_columns(
                l="max(IF(is_left, count, 0))", r="max(IF(is_left, 0, count))"
            )
        )
        .transform(lookup, totals, "lang")
        .select(
            "*",
            *aliased_columns(
                score=f"{as_decimal('a')} * n * 1000 DIV ({as_decimal('l')} * r)"
            ),
        )
        .groupBy("lang", "phrase")
        .agg(*aliased_columns(weakest="min(struct(score, cut, a, l, r, n))"))
        .join(subsumed, ["lang", "phrase"], "left_anti")
        .select(
            "lang",
            "phrase",
            *(f"weakest.{name}" for name in ("a", "l", "r", "n", "score")),
        )
    )


def top_collocations(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` collocations per language, with ``rank`` by score, count and phrase.

    Ranking runs in rounds over hash buckets, which bounds the rows per language in each task.
    """
    order = (desc("score"), desc("a"), "phrase")
    top_df = materialize(scored)
    num_buckets = math.ceil(top_df.count() / max(count, 1))
    while True:
        num_buckets = max(math.ceil(num_buckets / _RANKING_FAN_IN), 1)
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(bucket_window.orderBy(*order)).cast("long")
        top_df = top_df.withColumn("rank", rank).where(col("rank") <= count)
        if num_buckets == 1:
            return top_df.select("lang", "rank", *scored.drop("lang").columns)


def frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return all frequent words and phrases, materialized as ``lang``, ``phrase`` and ``count``.

    Only A-Z is lowercased, and phrases end at punctuation and line breaks. The empty phrase holds
    the language's total word count. A null ``text`` is treated as empty and a null ``lang`` as
    ``und``. Every row is counted regardless of ``doc_id``, other columns are ignored, and empty
    input gives empty output. A task needs memory of about twenty times its longest text's size.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED))
        .cast("binary")
        .alias("lang"),
        text_of("text").alias("text"),
        pmod(xxhash64("doc_id", "text"), lit(config.shards)).alias("shard"),
    )
    sizes = dict(texts.groupBy("shard").agg(F.sum(octet_length("text") + 1)).collect())
    thresholds = local_support_thresholds(sizes, config.min_count)
    parts = math.ceil(max(sizes.values(), default=1) / _PART_BYTES)
    with scratch_folder(docs.sparkSession, "phrases") as scratch_dir:
        candidates = _find_local_candidates(
            texts, thresholds, parts, config.max_words
        ).distinct()
        broadcast_filter = broadcast_model(
            docs.sparkSession, _CandidateFilter(candidates, parts, scratch_dir)
        )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield from _TokenizedTexts(batch).counts(
                broadcast_filter.value, config.max_words
            )

    partial_counts = texts.drop("shard").mapInArrow(
        count_candidates, "lang binary, phrase binary, n long"
    )
    return materialize(
        partial_counts.groupBy(
            *aliased_columns(lang="string(lang)", phrase="string(phrase)")
        )
        .agg(*aliased_columns(count="sum(n)"))
        .where(f"count >= {config.min_count} OR phrase = ''")
    )


def local_support_thresholds(sizes: dict[int, int], min_count: int) -> dict[int, int]:
    """Scale ``min_count`` by each shard's fraction of the total size, rounding up."""
    return {
        shard: -(-min_count * size // sum(sizes.values()))
        for shard, size in sizes.items()
    }


def _find_local_candidates(
    texts: DataFrame, thresholds: dict[int, int], parts: int, max_words: int
) -> DataFrame:
    """Return each phrase's ``key`` once per shard in which it meets the local support threshold."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            tokens = _TokenizedTexts(batch)
            shard_offsets = (batch["shard"].to_numpy().astype(np.uint64) * parts << 32)[
                tokens.rows
            ]
            keys = [
                shard_offsets[starts] + _partitioned_keys(fingerprints, parts)
                for starts, fingerprints in tokens.fingerprints(max_words)
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            partition_ids, bounds = _find_runs(keys >> 32)
            yield pa.record_batch(
                {
                    "cell": partition_ids.astype(np.int64),
                    "prints": binary_rows(keys.astype(np.uint32), bounds),
                    "counts": binary_rows(counts.astype(np.uint32), bounds),
                }
            )

    def filter_frequent(partition: pa.Table) -> pa.Table:
        shard, part = divmod(partition["cell"][0].as_py(), parts)
        fingerprints, counts = (
            flatten_bytes(partition[name].combine_chunks())[0].view(np.uint32)
            for name in ("prints", "counts")
        )
        entries = np.sort(fingerprints.astype(np.uint64) << 32 | counts)
        fingerprints, bounds = _find_runs(entries >> 32)
        is_frequent = (
            np.add.reduceat(entries & _LOW_32_BITS, bounds[:-1]) >= thresholds[shard]
        )
        return pa.table(
            {"key": part << 32 | fingerprints[is_frequent].astype(np.int64)}
        )

    partial_counts = texts.mapInArrow(
        count_phrases, "cell long, prints binary, counts binary"
    )
    # Treat the session's shuffle partition count as a minimum to keep each task's input bounded.
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = parts * len(thresholds)
    num_tasks = max(
        math.ceil(num_partitions / _PARTITIONS_PER_TASK),
        min(num_partitions, shuffle_partitions),
        1,
    )
    by_partition = partial_counts.repartition(num_tasks, "cell").groupBy("cell")
    return by_partition.applyInArrow(filter_frequent, "key long")


class _CandidateFilter:
    """A size-capped, single-hash Bloom filter of candidate phrases.

    The filter gives the same answer in every task, so false positives are also counted exactly and
    then dropped by the support threshold.
    """

    def __init__(self, candidates: DataFrame, parts: int, scratch_dir: Folder):
        candidates = materialize(candidates, scratch_dir)
        self._parts = parts
        self._size = (
            min(candidates.count() * _FILTER_BITS_PER_CANDIDATE, _MAX_SIEVE_BITS) + 1
        )
        indices, bits = (
            candidates.select(*aliased_columns(bit=f"key % {self._size}"))
            .groupBy(*aliased_columns(place="bit DIV 64"))
            .agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
            .columns
        )
        self._bits = np.zeros(self._size // 64 + 1, np.int64)
        self._bits[indices.to_numpy()] = bits.to_numpy()

    def passes(self, prints: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the fingerprints that may belong to a candidate."""
        bit = (_partitioned_keys(prints, self._parts) % self._size).astype(np.int64)
        return (self._bits[bit >> 6] >> (bit & 63) & 1).astype(bool)


class _TokenizedTexts:
    """A batch of texts as a flat sequence of words. ``rows`` maps each word to its source row."""

    def __init__(self, rows: pa.RecordBatch):
        lowered = pc.ascii_lower(rows["text"]).cast(pa.string())
        data, offsets = flatten_bytes(pc.binary_join_element_wise(lowered, "\n", ""))
        in_word = _IS_WORD_BYTE.take(data)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.rows = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        self._words = binary_rows(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self._langs = rows["lang"].dictionary_encode().take(self.rows)
        # Count the words from each position to the end of its segment.
        segment_ends = np.searchsorted(
            starts, np.flatnonzero(_IS_PHRASE_DELIMITER.take(data))
        )
        self._room = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))

    def fingerprints(
        self, max_words: int, candidate_filter: _CandidateFilter | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase start positions and fingerprints for each length from 1 to ``max_words``.

        If ``candidate_filter`` is given, a phrase and all of its subphrases must pass it.
        """
        word_hashes = _hash_values(self._words)
        starts = np.arange(len(word_hashes))
        fingerprints = _hash_values(self._langs)
        for length in range(1, max_words + 1):
            fingerprints = splitmix64(
                fingerprints * 3 + word_hashes[starts + (length - 1)]
            )
            if candidate_filter:
                passed = np.flatnonzero(candidate_filter.passes(fingerprints))
                starts = starts[passed]
                fingerprints = fingerprints[passed]
            yield starts, fingerprints
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & (self._room[starts[:-1]] > length)
            )
            starts = starts[extendable]
            fingerprints = fingerprints[extendable]

    def counts(
        self, candidate_filter: _CandidateFilter, max_words: int
    ) -> Iterator[pa.RecordBatch]:
        """Count the empty phrase and phrases passing the filter, keyed by words, not by hash."""
        word_ids = self._words.indices.to_numpy()
        prefix_ids = self._langs.indices.to_numpy().astype(np.int64)
        yield self._spelled(
            *np.unique(prefix_ids, return_index=True, return_counts=True)[1:], 0
        )
        for length, (starts, _) in enumerate(
            self.fingerprints(max_words, candidate_filter), 1
        ):
            keys = prefix_ids[starts] << 32 | word_ids[starts + (length - 1)]
            prefix_ids[starts] = phrase_ids = (
                pa.array(keys).dictionary_encode().indices.to_numpy()
            )
            counts = np.bincount(phrase_ids)
            phrase_starts = np.empty(len(counts), np.int64)
            phrase_starts[phrase_ids] = starts
            yield self._spelled(phrase_starts, counts, length)

    def _spelled(
        self, starts: np.ndarray, counts: np.ndarray, length: int
    ) -> pa.RecordBatch:
        words = self._words.take(
            (starts[:, None] + np.arange(length)).ravel()
        ).dictionary_decode()
        phrases = pa.ListArray.from_arrays(np.arange(len(starts) + 1) * length, words)
        langs = self._langs.take(starts).dictionary_decode()
        return pa.record_batch(
            {"lang": langs, "phrase": pc.binary_join(phrases, b" "), "n": counts}
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["text"]), SLICE_BYTES):
            yield batch[start:end]
        release_memory()


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest, values.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64)[values.indices.to_numpy()]


def _partitioned_keys(prints: np.ndarray, parts: int) -> np.ndarray:
    """Replace the upper 32 bits of each fingerprint with its partition index."""
    return (prints >> 32) * parts >> 32 << 32 | prints & _LOW_32_BITS


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundary offsets of their runs."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first], np.append(
        np.flatnonzero(is_first), len(sorted_values)
    )
