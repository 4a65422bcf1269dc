import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from jobtide.llm import jobs, simhash
from jobtide.sources.scratch import scratch_folder
from tests.llm.corpus import (
    make_edge_case_rows,
    find_connected_components,
    documents,
    sample_rows,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_cluster_labels(fingerprints, max_distance):
    values = {value for _, value in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    components = find_connected_components(values, edges)
    return [
        min(
            (
                i
                for i, other in fingerprints
                if other in components[value] and i is not None
            ),
            default=None,
        )
        for _, value in fingerprints
    ]


def test_job_matches_brute_force_pairwise_comparison(spark, tmp_path):
    near_duplicates = [
        {"doc_id": 500 + row["doc_id"], "text": f"{row['text']} more"}
        for row in sample_rows()[:40]
    ]
    rows = sample_rows() + near_duplicates + make_edge_case_rows(1_000_000)
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    labels = reference_cluster_labels(fingerprints, 4)
    assert len(set(labels)) < len({value for _, value in fingerprints}) - 10

    result_df = jobs.group_similar_texts(spark, write_documents(tmp_path, rows))
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,fingerprint:string,component_id:bigint>"
    )
    expected = [
        (doc_id, f"{value:016x}", label)
        for (doc_id, value), label in zip(fingerprints, labels)
    ]
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.parametrize("segment_bits, max_distance", [(2, 4), (8, 3)])
def test_no_matches_are_missed_at_max_distance_or_in_skewed_buckets(
    spark, segment_bits, max_distance
):
    rng = random.Random(segment_bits)

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    base_values = [rng.getrandbits(64) for _ in range(150)]
    values = base_values + [
        flip_random_bits(value, max_distance + n % 2)
        for n, value in enumerate(base_values)
    ]
    values += [flip_random_bits(base_values[0], 5, range(0, 64, 4)) for _ in range(200)]
    fingerprints = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    with scratch_folder(spark, "test") as scratch_dir:
        result = collect_tuples(
            simhash.label_components(
                fingerprints_df, max_distance, scratch_dir, segment_bits, 16
            )
        )
    assert [label for *_, label in sorted(result)] == reference_cluster_labels(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("points", [0, 10**6, 10**8, 10**11])
def test_any_four_bit_flips_leave_at_least_one_grid_key_unchanged(points):
    masks = np.array(simhash.grid_masks(points, 4, 2)).view(np.uint64)
    rng = random.Random(points)
    for _ in range(2_000):
        assert not (masks & sum(1 << bit for bit in rng.sample(range(64), 4))).all()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = max((row["text"] for row in sample_rows()), key=len)
    rows = [
        {"doc_id": 7, "text": text, "source": "copy"},
        {"doc_id": 3, "text": f"{text} more", "source": "first"},
        {"doc_id": None, "text": text, "source": "unnamed copy"},
        {"doc_id": None, "text": "alone without an id", "source": "unnamed"},
        *[{"doc_id": 9, "text": "a row that comes twice", "source": "repeated"}] * 2,
        {"doc_id": 9, "text": "other words under that id", "source": "same id"},
        {"doc_id": 11, "text": None, "source": "null"},
        {"doc_id": 12, "text": " ", "source": "blank"},
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        (row["source"], row["doc_id"]) for row in collect_dicts(deduplicated_df)
    ) == [
        ("first", 3),
        ("null", 11),
        ("repeated", 9),
        ("same id", 9),
        ("unnamed", None),
    ]
