"""Test that search cost depends on the most selective filter and that rank fusion is exact."""

import random
import string

import pyarrow as pa

from jobtide.operators.fusion import fuse_rankings
from jobtide.operators.search import SEARCHED_FIELDS, SavedSearches
from jobtide.operators.staging import with_ad_fields
from jobtide.plans import search
from jobtide.sources.store import TableStore
from jobtide.sources.tables import CURRENT_ADS, SEARCH_QUESTIONS, SKILL_CATALOG
from tests.model.search import fused
from tests.support import (
    FAKE_EMAIL,
    assert_same_rows,
    make_current_ad,
    make_df,
    stored_rows,
    collect_tuples,
    write_tables,
)


def random_letters(rng, length):
    return "".join(rng.choices(string.ascii_lowercase + "é.", k=length))


def make_ads_and_searches(spark, descriptions, filters):
    rows = [
        make_current_ad(str(n), description=t, employer={"name": "Big"})
        for n, t in enumerate(descriptions)
    ]
    questions = [
        {"question_id": index, **criteria} for index, criteria in enumerate(filters)
    ]
    return (
        with_ad_fields(make_df(spark, CURRENT_ADS, rows), *SEARCHED_FIELDS),
        SavedSearches(
            make_df(spark, SEARCH_QUESTIONS, questions),
            make_df(spark, SKILL_CATALOG, []),
        ),
    )


def test_many_short_keywords_generate_only_matching_candidates(spark, large_spark):
    rng = random.Random(0)
    texts = [random_letters(rng, 150) for _ in range(200)]
    keywords = ["", *(random_letters(rng, rng.randint(2, 4)) for _ in range(5_000))]
    expected = [
        (q, str(n))
        for q, k in enumerate(keywords)
        for n, t in enumerate(texts)
        if k in t
    ]
    filters = [{"keyword": keyword.upper(), "employer": "big"} for keyword in keywords]
    for session in (large_spark, spark):
        ads_df, searches = make_ads_and_searches(session, texts, filters)
        assert_same_rows(collect_tuples(searches.matches(ads_df)), expected)
    assert searches.candidates(ads_df, ("source_job_id",)).count() == len(expected)


def test_rank_fusion_is_exact_with_ties_and_low_ranked_candidates(large_spark):
    rng = random.Random(0)
    ads = [f"ad{index}" for index in range(300)]
    rankings = {
        1: ({ad: n for n, ad in enumerate(ads)}, {ad: -n for n, ad in enumerate(ads)}),
        2: (
            {ad: rng.randrange(3) + rng.random() / 1e7 for ad in ads},
            dict.fromkeys(ads[150:], 1),
        ),
        3: (
            {ad: rng.random() for ad in ads[:200]},
            {ad: rng.random() for ad in ads[190:]},
        ),
        4: ({}, {"ad7": 0.6}),
    }
    score_rows = (
        [
            {
                "question_id": question_id,
                "source_job_id": ad,
                score_column: float(score),
            }
            for question_id, scores in rankings.items()
            for ad, score in scores[ranking_index].items()
        ]
        for ranking_index, score_column in enumerate(("word_score", "similarity"))
    )
    top_df = fuse_rankings(
        *(large_spark.createDataFrame(pa.Table.from_pylist(s)) for s in score_rows), 5
    )
    top_df = top_df.select("question_id", "evidence_rank", *top_df.columns[1:-1])
    assert_same_rows(
        collect_tuples(top_df),
        [(q, *row) for q, scores in rankings.items() for row in fused(*scores)],
    )


def test_stored_word_index_handles_missing_embedding_and_excludes_contact_data(
    spark, tmp_path
):
    # The phone number is fictitious.
    texts = {"a": f"Ferries! Write to {FAKE_EMAIL} or +99 1234 5678", "b": "Dairies"}
    ads = [make_current_ad(job_id, description=text) for job_id, text in texts.items()]
    questions = [{"question_id": 1, "question_text": "Anything on FERRIES?"}]
    data_dir = write_tables(
        tmp_path / "data", current_ads=ads, search_questions=questions
    )
    store = TableStore(spark, str(tmp_path / "index"))
    search.build_word_index(spark, data_dir, store.root)
    evidence_df = search.hybrid_retrieve_evidence(spark, data_dir, store.root)
    assert collect_tuples(evidence_df.select("source_job_id", "fused_score")) == [
        ("a", 1 / 61)
    ]
    assert not any(
        fragment in str(stored_rows(store)) for fragment in ("madeup", "1234")
    )
