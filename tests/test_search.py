"""Test saved searches at scale, approximate retrieval and grounded answers."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobtide.operators import answers
from jobtide.operators.vector_index import ClusteredAds
from jobtide.plans import search
from jobtide.sources.store import TableStore
from tests.model import search as model
from tests.model import warehouse as warehouse_model
from tests.model.values import group_by
from tests.support import (
    FAKE_EMAIL,
    make_current_ad,
    collect_dicts,
    job_name,
    read_tables,
    make_isolated_session,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("job", [search.approx_retrieve_evidence], ids=job_name)
def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    job, data_dir, result
):
    tables = read_tables(data_dir)
    exact_matches = {
        (row[0], row[2])
        for row in model.retrieve_evidence(tables, use_filters=False)
        if row[1]
    }
    assert len(
        exact_matches & {row[:2] for row in collect_tuples(result)}
    ) >= 0.9 * len(exact_matches)
    query_vectors = {
        row["question_id"]: row["embedding"] for row in tables["search_questions"]
    }
    ad_vectors = {
        row["source_job_id"]: row["embedding"] for row in tables["ad_vectors"]
    }
    for question_id, rows in group_by(collect_dicts(result), "question_id").items():
        rows.sort(key=lambda row: (-row["similarity"], row["source_job_id"]))
        assert [row["evidence_rank"] for row in rows] == [1, 2, 3, 4, 5][: len(rows)]
        for row in rows:
            true_similarity = model.cosine_similarity(
                query_vectors[question_id], ad_vectors[row["source_job_id"]]
            )
            assert 0.5 <= row["similarity"] == pytest.approx(true_similarity)


@pytest.mark.parametrize("job", [search.grounded_answers], ids=job_name)
def test_answers_cite_only_retrieved_ads_at_requested_experience_level(
    job, data_dir, result
):
    tables = read_tables(data_dir)
    levels = ("graduate", "junior", "early career", "senior", "mid-level")
    questions = [
        row
        | {
            "experience_level": next(
                (x for x in levels if x in row["question_text"]), None
            )
        }
        for row in tables["search_questions"]
    ]
    retrieved = model.hybrid_retrieve_evidence(tables | {"search_questions": questions})
    evidence = group_by(retrieved, lambda row: row[0])
    assert sorted(result["question_id"].to_pylist()) == sorted(evidence)
    for row in collect_dicts(result):
        assert set(row["cited_job_ids"]) <= {
            job_id for _, _, job_id, *_ in evidence[row["question_id"]]
        }
        assert (
            row["answered"]
            == bool(row["cited_job_ids"])
            == (row["answer"] != answers.REFUSAL_MESSAGE)
        )
        assert all(f"[{job_id}]" in row["answer"] for job_id in row["cited_job_ids"])
        if row["answered"]:
            assert (0 < row["faithfulness"] < 1) == (
                "(does not mention" in row["answer"]
            )


@pytest.mark.parametrize("job", [search.answer_market_questions], ids=job_name)
def test_counts_and_rankings_cover_all_matching_ads(job, data_dir, result):
    tables = read_tables(data_dir)
    ads = [ad for ad in warehouse_model.build_enriched_ads(tables) if ad["open"]]
    questions = sorted(
        tables["market_questions"], key=lambda question: question["question_id"]
    )
    for question, row in zip(questions, collect_dicts(result), strict=True):
        kind, group_field, matches = (
            question["question_kind"],
            question["group_by"],
            model.filter_matching_ads(question, ads),
        )
        assert set(row["cited_job_ids"]) <= {ad["source_job_id"] for ad in matches}
        if kind == "count":
            assert (row["ad_count"], len(row["cited_job_ids"])) == (
                len(matches),
                min(len(matches), 5),
            )
        elif kind == "top" and group_field in ads[0]["facts"]:
            counts = Counter(
                sorted(value for ad in matches for value in ad["facts"][group_field])
            )
            limit = 5 if question["top_n"] is None else question["top_n"]
            assert [
                tuple(entry.values()) for entry in row["top_values"]
            ] == counts.most_common()[:limit]
        elif kind != "similar":
            assert row["refusal_reason"] == "unsupported_question"


def test_recall_generalises_to_held_out_queries_in_large_corpus(spark):
    rng = np.random.default_rng(0)
    topics = rng.normal(size=(300, 32))
    vectors = (
        topics[rng.integers(300, size=60_500)] + rng.normal(size=(60_500, 32)) * 0.8
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    query_vectors = vectors[:500]
    ad_vectors = vectors[500:]
    ads = pa.table(
        {"source_job_id": np.arange(60_000).astype(str), "embedding": list(ad_vectors)}
    )
    questions = pa.table(
        {"question_id": np.arange(500), "embedding": list(query_vectors)}
    )
    index = ClusteredAds.build(spark.createDataFrame(ads), trial_questions=50)
    retrieved = collect_tuples(index.search(spark.createDataFrame(questions)))
    exact_matches = {
        (question_id, str(ad_index))
        for question_id, similarities in enumerate(query_vectors @ ad_vectors.T)
        for ad_index in np.argpartition(similarities, -5)[-5:]
        if similarities[ad_index] >= 0.5
    }
    assert (
        len(exact_matches & {row[:2] for row in retrieved})
        >= 0.9 * len(exact_matches)
        > 2_000
    )
    assert index.probes < len(index.leaders.value) / 4


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_stored_index_returns_same_results_as_fresh_index(
    spark, data_dirs, tables, tmp_path
):
    data_dir = data_dirs[tables]
    index_dir = str(tmp_path)
    cells_df = search.build_evidence_index(spark, data_dir, index_dir)
    assert cells_df.dtypes == [("source_job_id", "string"), ("cell", "bigint")]
    stored_results = sorted(
        collect_tuples(search.approx_retrieve_evidence(spark, data_dir, index_dir))
    )
    assert stored_results == sorted(
        collect_tuples(search.approx_retrieve_evidence(spark, data_dir))
    )
    assert bool(stored_results) == (tables == "sample")


def test_approximate_search_does_not_depend_on_partitioning(spark, data_dirs):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    default_rows, shuffled_rows = (
        sorted(
            collect_tuples(
                search.approx_retrieve_evidence(session, data_dirs["sample"])
            )
        )
        for session in (spark, make_isolated_session(spark, shuffle_conf))
    )
    assert default_rows == shuffled_rows


@pytest.fixture(scope="module")
def answers_by_wording(spark, tmp_path_factory):
    description = f"Build ferry dashboards for {FAKE_EMAIL}.<p>We use SQL.</p>"
    question_texts = [
        "Which senior jobs deal with ferry dashboards using SQL?",
        "Which graduate jobs deal with ferry dashboards using SQL?",
        "Which senior jobs deal with payment flows using SQL?",
        "What will salaries be in ten years?",
        "How many senior vacancies are open?",
        "How many vacancies pay a million?",
        "Which skills are most requested for Data Engineers?",
    ]
    titles = {
        "a": "Senior Data Engineer",
        "b": "Senior Data Engineer, Go",
        "c": "Senior Go Analyst",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("questions"),
        current_ads=[
            make_current_ad(job_id, title=t, description=description)
            for job_id, t in titles.items()
        ],
        ad_vectors=[{"source_job_id": "a", "embedding": [1.0, 0.0]}],
        skill_catalog=[
            {"skill_id": len(name), "canonical_skill_name": name}
            for name in ("SQL", "Go")
        ],
        search_questions=[
            {"question_id": n, "question_text": text, "embedding": [1.0, 0.1]}
            for n, text in enumerate(question_texts)
        ],
    )
    return collect_dicts(search.grounded_answers(spark, data_dir))


def test_answer_quotes_relevant_sentence_and_redacts_contact_data(answers_by_wording):
    supported = answers_by_wording[0]
    expected_line = 'Senior Data Engineer "Build ferry dashboards for [email]." [a]'
    # Of the three ads, only "a" has an embedding.
    assert supported["answer"].splitlines()[0] == expected_line and supported[
        "cited_job_ids"
    ] == [*"acb"]
    assert supported["faithfulness"] == 1


def test_unmet_conditions_cause_refusal_or_lower_faithfulness(answers_by_wording):
    _, graduate, other_topic, off_topic, _, salary_count, _ = answers_by_wording
    assert graduate["refusal_reason"] == "no_evidence"
    assert (
        other_topic["answer"]
        .splitlines()[0]
        .endswith("[a] (does not mention payment, flows)")
    )
    assert other_topic["faithfulness"] == pytest.approx(2 / 3, abs=1e-4)
    assert (
        off_topic["refusal_reason"] == salary_count["refusal_reason"] == "weak_support"
    )


def test_count_and_ranking_intents_are_detected_from_question_text(answers_by_wording):
    count = answers_by_wording[4]
    ranking = answers_by_wording[6]
    assert (count["ad_count"], count["cited_job_ids"]) == (3, ["a", "b", "c"])
    assert ranking["answer"].splitlines() == [
        "Matching open vacancies: 2",
        "SQL: 2, such as [a]",
        "Go: 1, such as [b]",
    ]


def test_draft_answer_evaluation_is_persisted(spark, data_dirs, tmp_path):
    evaluations = collect_dicts(
        search.detect_unsupported_answers(spark, data_dirs["awkward"], str(tmp_path))
    )
    verdict_counts = Counter(
        verdict for row in evaluations for verdict in row["claim_verdicts"]
    )
    assert collect_dicts(
        TableStore(spark, str(tmp_path)).read(search.ANSWER_EVALUATION)
    ) == [
        {
            "answer_count": len(evaluations),
            "accepted_share": sum(row["accepted"] for row in evaluations)
            / len(evaluations),
            **{f"{verdict}_claims": count for verdict, count in verdict_counts.items()},
        }
    ]
