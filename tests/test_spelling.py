"""Test that the prefix filter has no false negatives and few false positives."""

import random

import pyarrow as pa
import pytest

from jobtide.operators import spelling
from jobtide.operators.spelling import EditTolerance
from jobtide.sources.scratch import scratch_folder
from tests.model.warehouse import cluster_spellings
from tests.support import assert_same_rows, collect_tuples


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(max_edits=3, characters_per_edit=4)]
)
def test_spelling_clusters_match_brute_force(spark, tolerance):
    rng, alphabet = random.Random(0), "aaab é😀"
    base_names = [
        "".join(rng.choices(alphabet, k=length)) for length in range(1, 17)
    ] + ["a" * 12]
    names = [add_typos(rng, rng.choice(base_names), alphabet) for _ in range(250)]
    canonical_df = spelling.canonicalise_spellings(
        spark.createDataFrame(pa.table({"name": [*names, None]})), tolerance
    )
    expected = cluster_spellings(
        names, tolerance.max_edits, tolerance.characters_per_edit
    )
    assert_same_rows(collect_tuples(canonical_df), expected)


def test_names_sharing_syllables_and_legal_form_generate_few_candidate_pairs(spark):
    rng = random.Random(0)
    syllables = "dal dri ska lov mor kvi hez tun vam rak bel gil".split()
    names = {
        f"the municipality of {''.join(rng.choices(syllables, k=6))} ltd"
        for _ in range(3_000)
    }
    names_df = spark.createDataFrame(pa.table({"name": sorted(names)}))
    with scratch_folder(spark, "test") as scratch:
        pair_count = (
            spelling.generate_candidate_pairs(names_df, EditTolerance(), scratch)
            .distinct()
            .count()
        )
    assert pair_count < 0.02 * len(names) ** 2 / 2


def test_rejects_tolerance_that_allows_false_negatives():
    with pytest.raises(ValueError):
        EditTolerance(characters_per_edit=3)
