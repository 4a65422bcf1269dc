"""Tokenization with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

import json
import os
import re
import string
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobtide.llm.tasks import binary_rows, flatten_bytes, lengths_to_offsets

# Token IDs are passed between operators as binary columns packed with this dtype.
ID_TYPE = np.dtype("<u4")

ENCODE_BYTES = 4 << 20
MEMORY_BYTES = 48 << 20

_WORDS_PER_BATCH = 2_000
_MAX_CACHE_CHUNKS = 256
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Pipeline steps that preserve word boundaries and process each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The steps above never split a word made of these Latin, Greek and Cyrillic letters. They only
# apply a per-character mapping.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if (letter + letter.lower()).isalpha() and unicodedata.is_normalized("NFC", letter)
)
_PLAIN_WORD = re.compile(f" ?[{PLAIN_LETTERS}]+")

# Sample text covering each kind of word boundary and normalization.
_PROBE_TEXT = (
    "It's  THE naïve Ünder-dog's 12,5%!\nWe'll\n\n see\tΟδός, "
    "Мир e\u0301 中文\u00a0 x\u2003 end. "
)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class DocumentEncoder:
    """Encodes texts as ``tokenizers`` does without adding special tokens, then appends ``end_id``.

    Texts are split at the tokenizer's own word boundaries, and up to ``MEMORY_BYTES`` of words and
    their token IDs are cached. Texts are encoded unsplit if the tokenizer is not known to preserve
    word boundaries, or if the IDs for a probe text differ, as they might after a library upgrade.
    The vocabulary file is read at construction time and serialized with the encoder.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._keeps_words_apart = _keeps_words_apart(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self.largest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._tokenizer = self._model = self._spelling = None
        self._memory = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null texts and the per-document offsets."""
        if self._tokenizer is None:
            self._load()
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_boundary[1:-1] = _find_word_boundaries(data)
            for token in self._added_tokens:
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                ):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_rows(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        doc_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(packed_ids.view(ID_TYPE), doc_offsets[1:], self.end_id)
        return ids, doc_offsets + np.arange(len(doc_offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up packed token IDs for distinct words, tokenizing and caching any misses."""
        word_indices = pc.index_in(self._memory["word"], words)
        cached_ids = self._memory["ids"].filter(word_indices.is_valid()).chunks
        hits = word_indices.drop_null().to_numpy()
        take_indices = np.full(len(words), -1)
        take_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(misses), _WORDS_PER_BATCH)
        )
        if new_ids := list(map(self._tokenize, batches)):
            self._remember(new_words, pa.concat_arrays(new_ids))
        return (
            pa.chunked_array([*cached_ids, *new_ids], pa.binary())
            .combine_chunks()
            .take(take_indices)
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Append entries to the cache as a new chunk to avoid copying existing entries."""
        cache = pa.concat_tables(
            [self._memory, pa.table([words, ids], schema=_CACHE_SCHEMA)]
        )
        while cache.nbytes > MEMORY_BYTES:
            # Frequent words tend to appear early, so evict the newer half.
            cache = cache[: len(cache) // 2]
        is_fragmented = cache["word"].num_chunks > _MAX_CACHE_CHUNKS
        self._memory = cache.combine_chunks() if is_fragmented else cache

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = list(map(self._word_ids, texts))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return binary_rows(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(lengths)
        )

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word, skipping costly normalization and pre-tokenization for plain words."""
        if self._spelling and _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        has_wordlike_token = any(
            _PLAIN_WORD.fullmatch(f"{token}a") for token in self._added_tokens
        )
        if self._keeps_words_apart and not has_wordlike_token:
            self._spelling = _plain_spelling(self._tokenizer)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() != expected_ids:
            self._keeps_words_apart, self._spelling = False, None
            self._memory = _CACHE_SCHEMA.empty_table()


def _plain_spelling(tokenizer: Tokenizer) -> dict[int, str | None]:
    """Build a translation table that reproduces the tokenizer's preprocessing of plain words."""

    def preprocess(word: str) -> str:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)
        )

    char_map = {letter: preprocess(letter) for letter in PLAIN_LETTERS}
    return str.maketrans(
        {**char_map, " ": preprocess(" a").removesuffix(char_map["a"]) or None}
    )


def _keeps_words_apart(config: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    steps = [
        *(normalizer.get("normalizers", [normalizer]) if normalizer else []),
        *(pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []),
    ]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not any(
            token["normalized"] and normalizer for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries between adjacent UTF-8 bytes.

    Boundaries occur where an ASCII letter is followed by an ASCII non-letter, at the start of
    whitespace, and between a single newline and an ASCII letter.
    """
    is_letter = (data | 0x20) - ord("a") < len(string.ascii_lowercase)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    # Non-ASCII whitespace has a lead byte of C2 or E1-E3.
    may_end_space = data <= ord(" ")
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - 0xE1 < 3
    ends_letter_run = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary = ends_letter_run | (is_space[1:] & ~may_end_space[:-1])
    is_boundary[1:] |= is_boundary[:-1] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_boundary
