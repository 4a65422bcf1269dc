"""Tests that an incremental index refresh covers the same ads as a full rebuild."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobtide.operators.retrieval import get_open_ad_vectors
from jobtide.operators.vector_index import INDEX_CENTROIDS, INDEXED_ADS, ClusteredAds
from jobtide.operators.word_index import WORD_POSTINGS, WordIndex
from jobtide.plans import index_refresh, search
from jobtide.sources.store import TableStore, Transaction
from jobtide.sources.tables import AD_VECTORS, CURRENT_ADS
from tests.support import assert_same_rows, make_current_ad, make_df, collect_tuples


def refresh_word_index(store, rows):
    with store.transaction() as transaction:
        return WordIndex.refresh(
            make_df(store.spark, CURRENT_ADS, rows).coalesce(1), transaction
        )


def make_ad_versions(titles):
    """Build current ad rows using title length as the event ID. A None title marks an ad inactive."""
    return [
        make_current_ad(job_id, "INACTIVE" if title is None else "ACTIVE", title=title)
        | {"latest_event_id": len(title or "")}
        for job_id, title in titles.items()
    ]


def assert_index_matches_titles(store, titles):
    index = WordIndex.load(store.snapshot())
    words_by_ad = {
        job_id: title.split() for job_id, title in titles.items() if title is not None
    }
    postings = [
        (word, job_id, term_freq, len(words))
        for job_id, words in words_by_ad.items()
        for word, term_freq in Counter(words).items()
    ]
    assert_same_rows(collect_tuples(index.postings), postings)
    assert_same_rows(
        collect_tuples(index.words), Counter(posting[0] for posting in postings).items()
    )
    assert collect_tuples(index.totals) == [
        (len(words_by_ad), sum(map(len, words_by_ad.values())))
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_word_index_tracks_new_updated_closed_and_reopened_ads(request, session):
    store = TableStore(request.getfixturevalue(session))
    steps = [
        ({"a": "sql sql analyst", "b": "java sql", "c": "", "d": None}, 3),
        ({"a": "sql lead", "b": None, "c": "", "d": "rust lead lead"}, 3),
        ({"a": "sql lead", "b": "java sql", "e": ""}, 4),
        ({}, 3),
    ]
    for titles, changed_count in steps:
        assert refresh_word_index(store, make_ad_versions(titles)) == changed_count
        assert_index_matches_titles(store, titles)


def test_refresh_skips_ads_with_unchanged_event_id(spark):
    store = TableStore(spark)
    refresh_word_index(store, [make_current_ad("a", title="kept")])
    updated_rows = [
        make_current_ad("a", title="unread"),
        make_current_ad("b", title="new"),
    ]
    assert refresh_word_index(store, updated_rows) == 1
    assert_index_matches_titles(store, {"a": "kept", "b": "new"})


def test_refresh_tokenizes_changed_text_only_once(spark, monkeypatch):
    store = TableStore(spark)
    tokenize_counts = []
    original_write = Transaction._write

    def spy_write(transaction, name, df, *args):
        if name == WORD_POSTINGS:
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            tokenize_counts.append(plan.count("regexp_extract_all"))
        return original_write(transaction, name, df, *args)

    refresh_word_index(store, make_ad_versions({"a": "sql", "b": "java"}))
    monkeypatch.setattr(Transaction, "_write", spy_write)
    titles = {"a": "sql lead sql", "b": ""}
    assert refresh_word_index(store, make_ad_versions(titles)) == 2
    assert tokenize_counts == [1]
    assert_index_matches_titles(store, titles)


def test_rebuild_from_other_documents_invalidates_recorded_versions(spark):
    store = TableStore(spark)
    rows = [make_current_ad("a", title="current")]
    refresh_word_index(store, rows)
    other_documents = spark.sql(
        "SELECT 'z' AS source_job_id, 'other' AS title, '' AS description"
    )
    with store.transaction() as transaction:
        WordIndex.build(other_documents, transaction)
    refresh_word_index(store, rows)
    assert_index_matches_titles(store, {"a": "current"})


def test_refresh_preserves_recall_on_new_topics_and_rebuilds_centroids_after_many_changes(
    spark,
):
    store = TableStore(spark)
    rng = np.random.default_rng(0)
    topics = rng.normal(size=(60, 16))
    vectors = (topics.repeat(50, axis=0) + 0.4 * rng.normal(size=(3000, 16))).astype(
        np.float32
    )

    def refresh(job_ids):
        ads = {
            "source_job_id": list(map(str, job_ids)),
            "embedding": list(vectors[job_ids]),
        }
        with store.transaction() as transaction:
            return ClusteredAds.refresh(
                spark.createDataFrame(pa.table(ads)), transaction
            )

    def get_cell_assignments():
        rows = collect_tuples(store.read(INDEXED_ADS).select("source_job_id", "cell"))
        return sorted((int(job_id), cell) for job_id, cell in rows)

    assert refresh(range(1500)) == 1500
    before = get_cell_assignments()
    centroid_paths = store.snapshot().paths(INDEX_CENTROIDS)
    vectors[200] = vectors[1999]
    assert refresh(range(200, 2000)) == 701
    after = get_cell_assignments()
    assert [job_id for job_id, _ in after] == list(range(200, 2000))
    assert after[1:1300] == before[201:] and after[0][1] == after[-1][1]
    assert store.snapshot().paths(INDEX_CENTROIDS) == centroid_paths

    query_vectors = topics[30:40].repeat(10, axis=0) + 0.4 * rng.normal(size=(100, 16))
    unit_vectors = vectors[200:2000] / np.linalg.norm(
        vectors[200:2000], axis=1, keepdims=True
    )
    top_ids = 200 + np.argsort(-query_vectors @ unit_vectors.T, axis=1)[:, :5]
    exact_matches = {
        (question_id, str(job_id))
        for question_id, job_ids in enumerate(top_ids)
        for job_id in job_ids
    }
    questions = pa.table(
        {"question_id": np.arange(100), "embedding": list(query_vectors)}
    )
    approx_matches = ClusteredAds.load(store.snapshot()).search(
        spark.createDataFrame(questions)
    )
    assert len(
        exact_matches & {row[:2] for row in collect_tuples(approx_matches)}
    ) >= 0.9 * len(exact_matches)

    assert refresh(range(200, 3000)) == 1000
    assert (
        store.snapshot().paths(INDEX_CENTROIDS) != centroid_paths
        and len(get_cell_assignments()) == 2800
    )


@pytest.mark.parametrize("job", [index_refresh.refresh_word_index])
def test_word_index_matches_full_rebuild_after_applying_pending_requests(
    spark, job, data_dir, result
):
    store = TableStore(spark)
    cell_assignments = index_refresh.refresh_evidence_index(spark, data_dir, store.root)
    vectors = AD_VECTORS.read(spark, data_dir)
    open_ads = get_open_ad_vectors(vectors, store.read(CURRENT_ADS.name))
    assert_same_rows(
        *(
            collect_tuples(ads.select("source_job_id"))
            for ads in (cell_assignments, open_ads)
        )
    )
    assert_same_rows(
        collect_tuples(result),
        collect_tuples(search.build_word_index(spark, store.root, store.root)),
    )
    assert index_refresh.refresh_indexes(store, vectors) == {"words": 0, "vectors": 0}
