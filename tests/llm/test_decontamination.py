import random
import re
from itertools import groupby

import pytest

from jobtide.llm import jobs
from jobtide.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    mask_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    make_long_text,
    make_document_rows,
    run_sql,
)
from tests.support import assert_same_rows, collect_dicts, sample_dir, collect_tuples

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def extract_terms(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def reference_contamination(rows, items, ngram_size):
    ngrams = [
        (item_id, terms[start : start + ngram_size])
        for item_id, terms in (
            (item_id, extract_terms(text)) for item_id, text in items
        )
        for start in range(max(len(terms) - ngram_size, 0) + 1 if terms else 0)
    ]
    for row in rows:
        words, matched_positions, matched_item_ids = (
            extract_terms(row["text"]),
            set(),
            set(),
        )
        for item_id, ngram in ngrams:
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield row["doc_id"], len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_job_matches_reference_sql(spark):
    report = (
        jobs.find_contamination(spark, sample_dir("sf0.01")).drop("n_near").toArrow()
    )
    expected = run_sql("contamination", sample_dir("sf0.01"))
    assert (report.column_names, report.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(collect_tuples(report)) == sorted(collect_tuples(expected))
    assert 0 < sum(report["contaminated"].to_pylist()) < len(report)


@pytest.mark.parametrize(("session", "slop"), [("spark", 2), ("large_spark", 0)])
def test_edge_cases_match_reference_with_and_without_broadcast(request, session, slop):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices("aAbcé", k=rng.randrange(30))) for _ in range(80)
    ]
    rows = make_document_rows(
        [*random_texts[:60], "la " * 50, "É É"]
    ) + make_edge_case_rows(20_000)
    items = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts[60:], make_long_text(300)[100:], "LA-" * 9]
        )
    ]
    items += [
        (None, "comes twice"),
        (99, "the highest id"),
        (99, "any id"),
        (99, "any id"),
    ]
    matches = PositionalIndex.build(documents(spark, rows)).search(
        make_benchmark_df(spark, items), 5, slop
    )
    assert_same_rows(
        collect_tuples(matches.by_document().drop("n_near")),
        reference_contamination(rows, items, 5),
    )


def test_persisted_index_returns_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "so: Quartz judges my vow",
        "quartz judges only my vow",
        "quartz my judges vow",
        "quartz judges not even my vow",
        "quartz judges a b c my vow",
        *["judges my vow"] * 3,
    ]
    PositionalIndex.build(
        documents(spark, make_document_rows(texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    matches = index.search(
        make_benchmark_df(spark, [(7, "black quartz judges my vow")]), 4, slop=2
    )
    assert sorted(collect_tuples(matches.occurrences())) == [
        (0, 1, 7, 1, 4, 0),
        (1, 0, 7, 1, 4, 1),
        (2, 0, 7, 1, 4, 1),
        (3, 0, 7, 1, 4, 2),
    ]
    assert sorted(collect_tuples(matches.by_document()))[:2] == [
        (0, 5, 4, [7], 0),
        (1, 5, 0, [], 1),
    ]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    rows = [
        *make_document_rows(["a leaked line", "a clean line", None]),
        {"doc_id": None, "text": "Leaked!"},
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "leaked")]))
    assert clean_df.columns == docs_df.columns and sorted(
        row[0] for row in collect_tuples(clean_df)
    ) == [1, 2]


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "word")]), (["word"], [])])
def test_search_handles_empty_corpus_or_benchmark(spark, texts, items):
    matches = PositionalIndex.build(documents(spark, make_document_rows(texts))).search(
        make_benchmark_df(spark, items)
    )
    assert collect_tuples(matches.by_document()) == [(0, 1, 0, [], 0)] * len(texts)


def reference_masked_text(text, items, ngram_size):
    ngrams = {
        tuple(terms[start : start + ngram_size])
        for terms in (extract_terms(item) for _, item in items)
        for start in range(max(len(terms) - ngram_size, 0) + 1)
    }
    words = list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))
    matched_positions = set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + ngram_size, len(words)) + 1):
            if tuple(word[0] for word in words[start:end]) in ngrams:
                matched_positions.update(range(start, end))
    for is_match, run in groupby(
        reversed(range(len(words))), matched_positions.__contains__
    ):
        if is_match:
            positions = list(run)
            text = f"{text[: words[positions[-1]].start()]}<$1>{text[words[positions[0]].end() :]}"
    return text


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_masking_changes_only_contaminated_passages(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    fragments = ["a ", "A, ", "b\n", "é-", "😀 ", "  "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8, 40))) for _ in range(44)
    ]
    rows = make_document_rows(
        [*random_texts[:40], "(Leaked) leaked, kept leaked"]
    ) + make_edge_case_rows(20_000)
    rows += [
        {"doc_id": 40, "text": "same id, nothing to hide"},
        {"doc_id": None, "text": "leaked"},
    ]
    items = [
        *enumerate(
            [
                *random_texts[40:],
                "leaked",
                None,
                make_long_text(300)[100:],
                "comes twice",
            ]
        )
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "map(1, 2) AS parts", "7 AS `row.mask`"
    )
    masked_df = mask_contaminated(docs_df, make_benchmark_df(spark, items), 4, "<$1>")
    expected = [
        row | {"text": reference_masked_text(row["text"], items, 4)}
        for row in collect_dicts(docs_df)
    ]
    assert "(<$1>, kept <$1>" in [row["text"] for row in expected]
    assert sorted(map(str, collect_dicts(masked_df))) == sorted(map(str, expected))


def test_merges_passages_and_reports_contamination_per_item(spark):
    texts = ["x one two three four y five six seven", "one two three alone", None]
    items = [
        (1, "one two three four and five six seven"),
        (2, "alone"),
        (3, "never seen"),
        (4, ""),
    ]
    index = PositionalIndex.build(documents(spark, make_document_rows(texts)))
    matches = index.search(make_benchmark_df(spark, [*items, items[1], (None, "y")]), 3)
    assert sorted(collect_tuples(matches.passages())) == [(0, 1, 9), (1, 0, 4)]
    expected = [(1, 8, 7, 2), (2, 1, 1, 1), (3, 2, 0, 0), (None, 1, 1, 1)]
    assert_same_rows(collect_tuples(matches.by_item()), expected)


def test_masking_empty_input_preserves_schema(spark):
    docs_df = documents(spark, [])
    masked_df = mask_contaminated(docs_df, make_benchmark_df(spark, [(1, "word")]))
    assert masked_df.dtypes == docs_df.dtypes and collect_tuples(masked_df) == []
