"""Text scoring with a log-bilinear language model, trained by noise-contrastive estimation.

Each text is tokenized into words followed by an end token. The model (Mnih and Teh, 2012) linearly
projects the embeddings of the preceding tokens to a prediction vector, and scores the next token by
its dot products with the output embeddings. Each probability has two learned factors. The first is
the *class* probability: the most frequent words each have a dedicated class, and the rest are
grouped by length and last character. The second is the word's probability within its class: its
exact ``count + 1`` times a context-dependent weight from its embedding (:mod:`~.word_vectors`),
normalised over the class. Probabilities therefore sum to one over a vocabulary of any size, with
one unknown word for each shared class.

Counts and weights are stored in a table with one row per word. Only a bounded number of frequent
words is broadcast. Rarer words are looked up with a join, which therefore has no hot keys from the
training corpus. The broadcast limit affects the query plan, but not the scores.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from jobtide.functions.expressions import aliased_columns
from jobtide.llm import word_vectors
from jobtide.llm.log_bilinear import END_CLASS, LogBilinear
from jobtide.llm.tasks import (
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    release_memory,
    segment_sums,
    broadcast_model,
    slice_bounds,
    iter_slices,
    split_words,
    text_of,
)
from jobtide.llm.word_counts import COUNT_BATCH_BYTES, WordCounts, aggregate_word_counts
from jobtide.operators.joins import salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

# Ending types by last character; the first match wins. Type 0 covers letters and non-ASCII.
_WORD_ENDINGS = (".?", "!", ",;:", string.digits, string.punctuation)
_NUM_ENDING_TYPES = len(_WORD_ENDINGS) + 1
_ENDING_TYPE_BY_BYTE = np.array(
    [
        next(
            (
                ending
                for ending, chars in enumerate(_WORD_ENDINGS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.int8,
)

# A word's shape combines its ending type with its byte length, capped at this value.
_NUM_LENGTH_BUCKETS = 16
_NUM_SHAPES = _NUM_ENDING_TYPES * _NUM_LENGTH_BUCKETS

# Longer words are replaced by a digest, so that any word is small enough to broadcast.
_MAX_WORD_BYTES = 80

_SLICE_BYTES = 4 << 20

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_context double, "
    "rare array<struct<word string, state int>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The top ``own_classes`` words get dedicated classes. Other words are weighted within their class
    for each of ``states`` context states. At most ``resident_words`` words are broadcast.
    The first epoch is split into ``stages`` of increasing size. In each stage and each later epoch,
    rows are hash-partitioned by content into shards of about ``shard_bytes``. Each shard trains in
    a deterministic order from the same starting parameters, and the results are averaged.
    """

    context: int = 2
    dimensions: int = 16
    own_classes: int = 1_000
    states: int = 8
    resident_words: int = 250_000
    noise_samples: int = 16
    learning_rate: float = 0.1
    stages: int = 3
    epochs: int = 1
    shard_bytes: int = 16 << 20
    seed: int = 0


class _WordClasses:
    """Token-to-class mapping. Words with dedicated classes are stored most frequent first."""

    def __init__(self, own: pa.Table, texts: int, mass_by_shape: np.ndarray):
        self.words = own["word"].combine_chunks()
        self.texts = texts
        self._shapes = own["shape"].to_numpy()
        self._smoothed = own["count"].to_numpy() + 1
        self.mass = self.mass_by_class(mass_by_shape)

    def mass_by_class(self, mass_by_shape: np.ndarray) -> np.ndarray:
        """Return the mass per class: the end token (0), then shapes, then dedicated classes."""
        shared_mass = (
            mass_by_shape - np.bincount(self._shapes, self._smoothed, _NUM_SHAPES) + 1
        )
        return np.concatenate([[self.texts + 1], shared_mass, self._smoothed])

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        indices = _lookup_word_indices(words, self.words)
        return 1 + np.where(indices >= 0, _NUM_SHAPES + indices, _shapes(words))

    def tokens(self, words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
        """Return the class ids of the words, with an end token after each text."""
        return np.insert(
            self.of(words.dictionary)[words.indices.to_numpy()], offsets[1:], END_CLASS
        )


class _InMemoryVocabulary:
    """The broadcast part of the vocabulary, with the normaliser for each class and state."""

    def __init__(self, rows: pa.Table, mass: np.ndarray):
        self.words = rows["word"].combine_chunks()
        self.log_counts = np.log10(rows["count"].to_numpy() + 1)
        self.leanings = np.column_stack(
            [rows[name] for name in _state_column_names(mass.shape[1])]
        )
        self.log_mass = np.log10(mass)


def _state_column_names(n_states: int) -> list[str]:
    """Return the names of the per-state columns."""
    return [f"in_state_{state}" for state in range(n_states)]


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _shapes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    lengths = np.minimum(np.diff(offsets), _NUM_LENGTH_BUCKETS).astype(np.int8)
    return (
        _ENDING_TYPE_BY_BYTE[data[offsets[1:] - 1]] * _NUM_LENGTH_BUCKETS + lengths - 1
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Run :func:`split_words`, replacing long words with a space, digest and last character."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    distinct = words.dictionary
    is_long = byte_lengths(distinct) > _MAX_WORD_BYTES
    if is_long.any():
        long_words = distinct.filter(is_long).to_pylist()
        digests = [
            f" {sha256(word.encode()).hexdigest()}{word[-1]}" for word in long_words
        ]
        distinct = pc.replace_with_mask(
            distinct, is_long, pa.array(digests, distinct.type)
        )
    return pa.DictionaryArray.from_arrays(words.indices, distinct), offsets


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``tokens`` and ``distinct_tokens`` include the end token.

    ``vocabulary`` has one row per ``word``, with its ``count`` and its log10 weight in each state.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    classes: Broadcast
    resident: Broadcast
    network: LogBilinear
    states: word_vectors.StateCodebook

    @classmethod
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all tokens in ``text``. Null texts count as empty; duplicate rows are kept.

        The result is independent of the partitioning and order of ``docs``. Empty input gives a
        uniform class distribution. A task needs memory of about 30 times its longest text's size.
        """
        with scratch_folder(docs.sparkSession, "counts") as scratch_dir:
            return cls._train(docs, config, scratch_dir)

    @classmethod
    def _train(
        cls, docs: DataFrame, config: TrainingConfig, scratch_dir: Folder
    ) -> "LanguageModel":
        hash_fraction = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
        texts = docs.select(text_of("text").alias("text"), hash_fraction.alias("lot"))
        # The corpus size is not known yet, so use one bucket per input partition. No text is read.
        partition_ids = docs.selectExpr("spark_partition_id() + 1 AS task")
        n_texts, n_tasks = partition_ids.selectExpr(
            "count(*)", "coalesce(max(task), 1)"
        ).first()
        counts = materialize(
            _build_word_table(texts, n_tasks, _count_words), scratch_dir
        )
        aggregates = aliased_columns(
            words="count(*)",
            uses="sum(count)",
            size="sum(count * (octet_length(word) + 1))",
        )
        shape_stats = counts.groupBy("shape").agg(*aggregates).collect()
        corpus_bytes = sum(row.size for row in shape_stats)
        mass_by_shape = np.zeros(_NUM_SHAPES)
        for row in shape_stats:
            mass_by_shape[row.shape] = row.words + row.uses
        top_words = (
            counts.orderBy(desc("count"), "word").limit(config.own_classes).toArrow()
        )
        classes = _WordClasses(top_words, n_texts, mass_by_shape)
        classes_bc = broadcast_model(docs.sparkSession, classes)

        network = LogBilinear(
            classes.mass, config.context, config.dimensions, config.seed
        )
        stages = pairwise(
            [0, *(4.0**-stage for stage in reversed(range(config.stages)))]
        )
        for round_id, (low, high) in enumerate(
            [*stages, *[(0, 1)] * (config.epochs - 1)]
        ):
            n_shards = math.ceil((high - low) * corpus_bytes / config.shard_bytes)
            subset = texts.where((col("lot") >= low) & (col("lot") < high))
            subset = subset.repartition(max(n_shards, 1), "lot").sortWithinPartitions(
                "lot"
            )
            network = _train_and_average(network, subset, classes_bc, config, round_id)

        codebook = word_vectors.StateCodebook(network, config.states, config.seed)
        n_buckets = corpus_bytes // COUNT_BATCH_BYTES + 1
        state_counts = materialize(
            _count_by_state(texts, n_buckets, classes_bc, network, codebook),
            scratch_dir,
        )
        vocabulary = materialize(
            _fit_state_weights(state_counts, codebook, config.noise_samples)
        )
        weights = _sums_by_shape(
            vocabulary, "(count + 1) * exp(ln(10) * {})", config.states
        )
        mass = np.column_stack([classes.mass_by_class(column) for column in weights.T])
        in_memory_vocab = _InMemoryVocabulary(
            _most_frequent_words(vocabulary, config.resident_words), mass
        )
        return cls(
            vocabulary,
            tokens=sum(row.uses for row in shape_stats) + n_texts,
            distinct_tokens=sum(row.words for row in shape_stats) + (n_texts > 0),
            classes=classes_bc,
            resident=broadcast_model(docs.sparkSession, in_memory_vocab),
            network=network,
            states=codebook,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the whole ``text``, and ``base_score`` is the
        add-one smoothed unigram baseline. A null or empty text is just the end token. Rows with null
        or duplicate ids are scored independently. Other columns are ignored, and empty input gives
        an empty result.
        """
        broadcasts = (
            self.classes,
            self.resident,
            broadcast_model(docs.sparkSession, self.network),
        )
        codebook = self.states

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in slice_bounds(
                    byte_lengths(batch["text"]), _SLICE_BYTES
                ):
                    yield _partial_scores(
                        batch[start:end], *(bc.value for bc in broadcasts), codebook
                    )
                release_memory()

        texts = docs.select("doc_id", text_of("text").alias("text"))
        schema = f"{texts.select('doc_id').schema.toDDL()}, {_PARTIAL_SCORES_SCHEMA}"
        partial_scores = texts.mapInArrow(score_partition, schema)
        # Generated row ids are only safe to use as a join key once materialized.
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", inline("rare"))
        state_cols = enumerate(_state_column_names(len(codebook.predictions)))
        weight_sql = f"CASE state {' '.join(f'WHEN {n} THEN {name}' for n, name in state_cols)} END"
        aggregates = aliased_columns(
            rare_known="count(*)",
            rare_counts="sum(log10(count + 1))",
            rare_leanings=f"sum({weight_sql})",
        )
        rare_scores = (
            salted_join(rare_words, self.vocabulary, "word", "inner")
            .groupBy("row")
            .agg(*aggregates)
        )
        log_counts = expr("log_counts + coalesce(rare_counts, 0)")
        log_total = float(np.log10(self.tokens + self.distinct_tokens + 1))
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + expr("log_context + coalesce(rare_leanings, 0)")).alias(
                "score"
            ),
        )


def _build_word_table(
    texts: DataFrame,
    n_buckets: int,
    count_fn: Callable[[pa.Array], WordCounts],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each ``word`` with its ``shape``, ``count`` and any counts in ``extra_cols``."""

    def to_record_batch(words: pa.Array, totals: np.ndarray) -> pa.RecordBatch:
        columns = [words, _shapes(words), *totals.T]
        return pa.record_batch(columns, ["word", "shape", "count", *extra_cols])

    return aggregate_word_counts(
        texts, n_buckets, count_fn, to_record_batch, _word_schema(extra_cols, "long")
    )


def _count_words(texts: pa.Array) -> WordCounts:
    words, word_ids = _merge_vocabularies(
        [_words(chunk)[0] for chunk in iter_slices(texts)]
    )
    return words, np.bincount(word_ids, minlength=len(words))[:, None]


def _merge_vocabularies(
    chunks: list[pa.DictionaryArray],
) -> tuple[pa.Array, np.ndarray]:
    """Return the merged dictionary of all chunks and the index of each occurrence in it."""
    words = pa.concat_arrays(chunks)
    return words.dictionary, words.indices.to_numpy()


def _count_by_state(
    texts: DataFrame,
    n_buckets: int,
    classes_bc: Broadcast,
    network: LogBilinear,
    codebook: word_vectors.StateCodebook,
) -> DataFrame:
    """Return each word's total ``count``, plus per-state counts for words in shared classes."""
    state_cols = _state_column_names(len(codebook.predictions))

    def assign_states(chunk: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        words, offsets = _words(chunk)
        tokens = classes_bc.value.tokens(words, offsets)
        return words, codebook.of(network.contexts(tokens))[tokens != END_CLASS].astype(
            np.int32
        )

    def count_slice(rows: pa.Array) -> WordCounts:
        chunks, state_ids = zip(*map(assign_states, iter_slices(rows)))
        words, word_ids = _merge_vocabularies(list(chunks))
        state_counts = np.zeros((len(state_cols), len(words)), np.int32)
        np.add.at(
            state_counts.ravel(),
            np.concatenate(state_ids) * len(words) + word_ids,
            np.int32(1),
        )
        counts = state_counts.sum(axis=0, dtype=np.int32)
        state_counts[:, classes_bc.value.of(words) > _NUM_SHAPES] = 0
        return words, np.vstack([counts, state_counts]).T

    return _build_word_table(texts, n_buckets, count_slice, state_cols)


def _fit_state_weights(
    state_counts: DataFrame, codebook: word_vectors.StateCodebook, noise_samples: int
) -> DataFrame:
    """Fit an embedding to each word's per-state counts and replace them with log10 weights."""
    state_cols = _state_column_names(len(codebook.predictions))
    shape_counts = _sums_by_shape(state_counts, "{}", len(state_cols))
    state_probs = shape_counts / shape_counts.sum(axis=1, keepdims=True).clip(1)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch[name] for name in state_cols])
            class_state_probs = state_probs[batch["shape"].to_numpy()]
            log_weights = word_vectors.leanings(
                counts, class_state_probs, codebook.predictions, noise_samples
            )
            columns = [*batch.drop_columns(state_cols).columns, *log_weights.T.copy()]
            yield pa.record_batch(columns, batch.column_names)

    return state_counts.mapInArrow(fit_partition, _word_schema(state_cols, "float"))


def _word_schema(extra_cols: Sequence[str], data_type: str) -> str:
    extra_fields = (f"{name} {data_type}" for name in extra_cols)
    return ", ".join(["word string, shape byte, count long", *extra_fields])


def _sums_by_shape(words: DataFrame, sql_template: str, n_states: int) -> np.ndarray:
    """Apply ``sql_template`` to each state column and sum the results by shape."""
    aggregates = (
        F.sum(expr(sql_template.format(name))) for name in _state_column_names(n_states)
    )
    sums = np.zeros((_NUM_SHAPES, n_states))
    for shape, *values in words.groupBy("shape").agg(*aggregates).collect():
        sums[shape] = values
    return sums


def _most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` top words, using a histogram cutoff to avoid a global sort."""
    binned = vocabulary.withColumn("band", floor(16 * log2("count")))
    histogram = sorted(binned.groupBy("band").count().collect(), reverse=True)
    exceeds_limit = np.cumsum([n_words for _, n_words in histogram]) > max_words
    cutoff = next(
        (band for (band, _), is_over in zip(histogram, exceeds_limit) if is_over), -1
    )
    return binned.where(col("band") > cutoff).drop("band").toArrow()


def _train_and_average(
    network: LogBilinear,
    texts: DataFrame,
    classes_bc: Broadcast,
    config: TrainingConfig,
    round_id: int,
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [config.seed, round_id, TaskContext.get().partitionId()]
        )
        local_network = network.with_parameters(network.parameters)
        n_tokens = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                tokens = classes_bc.value.tokens(*_words(chunk))
                local_network.learn(
                    tokens, config.noise_samples, config.learning_rate, rng
                )
                n_tokens += len(tokens)
        if n_tokens:
            values = pa.array([local_network.parameters], pa.list_(pa.float32()))
            yield pa.record_batch({"tokens": [n_tokens], "parameters": values})

    # Sum as decimals so that the result is independent of aggregation order.
    weighted_mean = "double(sum(CAST(value AS DECIMAL(15, 9)) * tokens)) / sum(tokens)"
    averages = (
        texts.mapInArrow(train_partition, "tokens long, parameters array<float>")
        .select("tokens", posexplode("parameters").alias("place", "value"))
        .groupBy("place")
        .agg(*aliased_columns(value=weighted_mean))
        .toArrow()
        .sort_by("place")
    )
    return (
        network.with_parameters(averages["value"].to_numpy())
        if len(averages)
        else network
    )


def _partial_scores(
    docs: pa.RecordBatch,
    classes: _WordClasses,
    vocab: _InMemoryVocabulary,
    network: LogBilinear,
    codebook: word_vectors.StateCodebook,
) -> pa.RecordBatch:
    """Score a batch, omitting counts and weights of ``rare`` words, which are listed for a join."""
    words, offsets = _words(docs["text"])
    tokens = classes.tokens(words, offsets)
    token_offsets = offsets + np.arange(len(offsets))
    state_ids = codebook.of(network.contexts(tokens)).astype(np.int32)
    class_scores = network.log_probabilities(tokens) / np.log(10)
    class_scores -= vocab.log_mass[tokens, state_ids]

    word_ids = _lookup_word_indices(words.dictionary, vocab.words)[
        words.indices.to_numpy()
    ]
    is_matched = word_ids >= 0
    state_ids = state_ids[tokens != END_CLASS]
    matched_ids = word_ids[is_matched]
    matched_offsets = lengths_to_offsets(is_matched)[offsets]
    log_weights = segment_sums(
        vocab.leanings[matched_ids, state_ids[is_matched]], matched_offsets, np.float64
    )
    log_counts = segment_sums(vocab.log_counts[matched_ids], matched_offsets)
    rare_words = pa.StructArray.from_arrays(
        [words.filter(~is_matched).dictionary_decode(), state_ids[~is_matched]],
        ["word", "state"],
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_known": np.diff(matched_offsets) + (classes.texts > 0),
            "log_counts": log_counts + np.log10(classes.texts + 1),
            "log_context": segment_sums(class_scores, token_offsets) + log_weights,
            "rare": pa.ListArray.from_arrays(offsets - matched_offsets, rare_words),
        }
    )
