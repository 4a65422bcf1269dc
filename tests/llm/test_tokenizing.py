import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import tokenizing
from jobtide.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_rows

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *"aZsé'1.,=<|İΣß中🦜\u0301\u0338\x00",
    *("  ", "'s", "'LL", "the", "<|endoftext|>"),
]


@cache
def encoder_and_library(path):
    return DocumentEncoder(path, end_id=7), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(path, texts):
    encoder, reference = encoder_and_library(path)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_word_splitting_preserves_token_ids(name, texts):
    assert_matches_reference_tokenizer(vocabulary_path(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_cache_eviction_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 10_000)
    for row in sample_rows()[:30]:
        assert_matches_reference_tokenizer(
            vocabulary_path(name), [row["text"], *EDGE_CASE_TEXTS[1:]]
        )


def test_memory_stays_bounded_across_small_batches_of_unseen_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 500_000)
    path = vocabulary_path(VOCABULARIES[0])
    baseline_bytes = pa.total_allocated_bytes()
    for start in range(0, 100_000, 50):
        assert_matches_reference_tokenizer(
            path, [" ".join(map(str, [0, *range(start, start + 50)]))]
        )
        assert pa.total_allocated_bytes() - baseline_bytes < 3 * tokenizing.MEMORY_BYTES


def test_unrecognised_tokenizer_config_skips_word_splitting(tmp_path):
    config = json.loads(Tokenizer.from_file(vocabulary_path(VOCABULARIES[0])).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        str(path), ["Words, and marks.", *EDGE_CASE_TEXTS[1:]]
    )


@pytest.mark.parametrize("added", ["ab", " ab", " "])
def test_added_tokens_are_matched_inside_plain_words(tmp_path, added):
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARIES[0]))
    tokenizer.add_special_tokens([added])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    assert_matches_reference_tokenizer(
        path, ["ab", " about", "Table", "a cab about town"]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_plain_letter_encoding_matches_reference_tokenizer(name):
    texts = [f"{c} {c}{c} a{c}b\n{c}a\nA{c}" for c in tokenizing.PLAIN_LETTERS]
    assert_matches_reference_tokenizer(
        vocabulary_path(name), [*texts, tokenizing.PLAIN_LETTERS]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_fast_path_is_disabled_only_on_reference_mismatch(name, monkeypatch):
    texts = pa.array(["Some plain words, twice: plain words."])
    path = vocabulary_path(name)
    baseline_encoder = DocumentEncoder(path, end_id=7)
    expected = baseline_encoder.encode(texts)[0].tolist()
    monkeypatch.setattr(
        tokenizing, "_plain_spelling", lambda tokenizer: str.maketrans("e", "o")
    )
    patched_encoder = DocumentEncoder(path, end_id=7)
    assert patched_encoder.encode(texts)[0].tolist() == expected
    assert (
        baseline_encoder._keeps_words_apart and not patched_encoder._keeps_words_apart
    )
