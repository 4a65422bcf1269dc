import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobtide.llm import collocations, jobs
from jobtide.llm.collocations import MiningConfig
from tests.llm.corpus import make_edge_case_rows, documents, make_document_rows, run_sql
from tests.support import assert_same_rows, sample_dir, collect_tuples


def count_phrases(rows, max_words=5):
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, tuple(words[start:end])) for end in ends)
    return counts


def reference_collocations(rows, min_count, subsumed_percent=100):
    counts = count_phrases(rows)
    candidates = {
        key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), a in candidates.items()
        for j in range(len(words) + 1)
        for i in range(j)
        if j - i < len(words) and 100 * a >= subsumed_percent * counts[lang, words[i:j]]
    }
    for (lang, words), a in candidates.items():
        n = counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        if (lang, words) not in subsumed:
            yield lang, " ".join(words), a, left, right, n, 1000 * a * n // (
                left * right
            )


def make_random_documents(count):
    rng = random.Random(count)
    fragments = [
        "new York",
        "NEW",
        "of",
        "the",
        "É",
        "é",
        "a b c d e f",
        "x.",
        "y,\t",
        "\n",
        "z z",
    ]
    return [
        {
            "doc_id": doc_id,
            "lang": rng.choice(["en", "en", "fr", "und", "", None]),
            "text": " ".join(rng.choices(fragments, k=rng.randrange(40))),
        }
        for doc_id in range(count)
    ]


def test_job_matches_reference_sql(spark):
    ranked = jobs.rank_collocations(spark, sample_dir("sf0.01")).toArrow()
    expected = run_sql("ranked_collocations", sample_dir("sf0.01"))
    assert (ranked.column_names, ranked.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(collect_tuples(ranked)) == sorted(collect_tuples(expected)) != []


@pytest.mark.parametrize(("shards", "subsumed_percent"), [(3, 100), (40, 30)])
def test_edge_cases_match_reference_across_shard_counts(
    spark, monkeypatch, shards, subsumed_percent
):
    monkeypatch.setattr(collocations, "_PART_BYTES", 20_000)
    rows = (
        make_random_documents(300)
        + make_edge_case_rows()
        + [{"doc_id": 7, "text": "la la la la la la la"}] * 150
    )
    result_df = collocations.find_collocations(
        documents(spark, rows),
        MiningConfig(min_count=12, shards=shards),
        subsumed_percent,
    )
    assert_same_rows(
        collect_tuples(result_df), reference_collocations(rows, 12, subsumed_percent)
    )


def test_saturated_prefilter_does_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_MAX_SIEVE_BITS", 500)
    rows = make_random_documents(200)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in count_phrases(rows, 3).items()
        if count >= 25 or not words
    ]
    config = MiningConfig(min_count=25, max_words=3)
    assert_same_rows(
        collect_tuples(collocations.frequent_phrases(documents(spark, rows), config)),
        expected,
    )


@given(st.lists(st.integers(1, 10**15), min_size=1, max_size=20), st.integers(1, 1_000))
def test_phrase_infrequent_in_every_shard_is_globally_infrequent(
    shard_sizes, min_count
):
    thresholds = collocations.local_support_thresholds(
        dict(enumerate(shard_sizes)), min_count
    )
    assert sum(threshold - 1 for threshold in thresholds.values()) < min_count


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 10**14 + 7
    a = 10**12 + 3
    left = 3 * 10**12 + 1
    right = 7 * 10**12 + 9
    counts = [("en", "", n), ("en", "x y", a), ("en", "x", left), ("en", "y", right)]
    counts_df = spark.createDataFrame(counts, "lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *args: counts_df)
    assert collect_tuples(collocations.find_collocations(None)) == [
        ("en", "x y", a, left, right, n, 1000 * a * n // (left * right))
    ]


def test_top_k_breaks_ties_by_count_then_byte_order(spark):
    rows = [("ab"[n % 2], "￮😀z"[n % 3] + str(n), n % 5, n % 7) for n in range(2_000)]
    scored_df = spark.createDataFrame(
        rows, "lang string, phrase string, a long, score long"
    )
    rows.sort(key=lambda row: (-row[3], -row[2], row[1].encode()))
    expected = [
        (lang, rank, *row[1:])
        for lang in "ab"
        for rank, row in enumerate([row for row in rows if row[0] == lang][:25], 1)
    ]
    assert (
        sorted(collect_tuples(collocations.top_collocations(scored_df, 25))) == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_input_without_words_returns_no_rows(spark, texts):
    result_df = collocations.find_collocations(
        documents(spark, make_document_rows(texts))
    )
    assert collect_tuples(collocations.top_collocations(result_df, 10)) == []
