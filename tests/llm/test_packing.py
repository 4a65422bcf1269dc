import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import jobs, packing
from jobtide.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    make_document_rows,
    sample_rows,
)
from tests.support import assert_same_rows, collect_dicts, sample_dir, collect_tuples

VOCABULARY_PATH = vocabulary_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(VOCABULARY_PATH, end_id=0)


def reference_token_ids(text):
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    )


def group_and_check_sequences(chunks, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            [0, *(chunk["length"] for chunk in sequence_chunks)]
        )
        assert [
            chunk["offset"] for chunk in sequence_chunks
        ] == offsets and total_length <= capacity
    return sequences


def test_job_packs_every_token_once_with_low_padding(spark):
    result_df = jobs.pack_documents(spark, sample_dir("sf0.01"))
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    assert result_df.dtypes == [(name, "bigint") for name in columns]
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"])
        for row in sample_rows(scale="sf0.01")
    }
    chunks = collect_dicts(result_df)
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(
        tuple(c.values()) for c in chunks
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_counts.total() > 0.997 * 1024 * len(
        group_and_check_sequences(chunks, 1024)
    )


def test_edge_case_rows_are_assembled_into_padded_sequences(spark, encoder):
    rows = make_edge_case_rows()
    packed_df = packing.pack(documents(spark, rows), encoder, 50, max_padding=0)
    chunks = collect_dicts(packed_df)
    assert_same_rows(
        [
            (chunk["doc_id"], *indexed_token)
            for chunk in chunks
            for indexed_token in enumerate(
                np.frombuffer(chunk["ids"], "<u4"), chunk["start"]
            )
        ],
        [
            (row["doc_id"], *pair)
            for row in rows
            for pair in enumerate(reference_token_ids(row["text"]))
        ],
    )
    expected = [
        (
            sequence_id,
            [chunk["doc_id"] for chunk in sequence_chunks],
            [chunk["length"] for chunk in sequence_chunks],
            (b"".join(chunk["ids"] for chunk in sequence_chunks) + b"\x09\0\0\0" * 50)[
                :200
            ],
        )
        for sequence_id, sequence_chunks in group_and_check_sequences(
            chunks, 50
        ).items()
    ]
    assert_same_rows(
        collect_tuples(packing.assemble_sequences(packed_df, 50, pad_id=9)), expected
    )


@pytest.fixture(scope="module")
def mostly_copies(spark):
    return documents(
        spark,
        make_document_rows(" a" * (10 if n % 2 else n % 19) for n in range(3_000)),
    )


def test_hard_to_pack_duplicates_split_identically_across_partition_counts(
    mostly_copies, encoder
):
    first_df, second_df = (
        packing.pack(mostly_copies.repartition(n), encoder, 20) for n in (1, 5)
    )
    assert_same_rows(collect_tuples(first_df), collect_tuples(second_df))
    chunks = collect_dicts(first_df)
    assert sum(chunk["length"] for chunk in chunks) > 0.998 * 20 * len(
        group_and_check_sequences(chunks, 20)
    )


def test_short_documents_are_not_split_when_padding_is_unlimited(
    mostly_copies, encoder
):
    chunks = collect_dicts(
        packing.pack(mostly_copies, encoder, 20, max_padding=float("inf"))
    )
    assert len(chunks) == 3_000
    assert len(group_and_check_sequences(chunks, 20)) <= sum(
        chunk["length"] >= 10 for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 80),
)
def test_subset_sum_matches_brute_force(available, capacity):
    selections = product(*(range(count + 1) for count in available.values()))
    sums = (
        sum(length * n for length, n in zip(available, selection))
        for selection in selections
    )
    subset = packing.solve_subset_sum(available.items(), capacity)
    assert subset <= Counter(available)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_plan_is_optimal_and_compact_where_best_fit_is_suboptimal():
    count = 10**12
    plan = list(
        packing.plan_sequences({5: count, 4: count, 3: 3 * count, 2: count}, 10)
    )
    assert plan == [
        ({5: 2}, count // 2),
        ({4: 1, 3: 2}, count),
        ({3: 2, 2: 2}, count // 2),
    ]


@settings(deadline=None, database=None, max_examples=40)
@example({600: 10**12})
@given(
    st.dictionaries(st.integers(1, 1024), st.integers(1, 10**9), min_size=1, max_size=8)
)
def test_plan_covers_any_histogram_with_bounded_padding_and_size(histogram):
    slots = packing._plan_slots(histogram, 1024, 0.001).to_pylist()
    tokens_by_length = Counter()
    last_sequence_ids = []
    for slot in slots:
        num_chunks = slot["end_rank"] - slot["first_rank"]
        tokens_by_length[slot["length"]] += num_chunks * slot["taken"]
        last_sequence_ids.append(
            slot["first_position"] // 1024
            + (slot["first_turn"] + num_chunks - 1) // slot["uses"]
        )
    assert tokens_by_length == {
        length: length * count for length, count in histogram.items()
    }
    assert (
        max(last_sequence_ids) * 1023 <= tokens_by_length.total()
        and len(slots) < 20_000
    )
