import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobtide.llm import jobs
from jobtide.llm.tokenizing import vocabulary_path
from jobtide.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    sample_rows,
    write_documents,
)
from tests.support import collect_dicts, job_name, sample_dir


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = list(
        {
            row["text"][-200:]: row for row in sample_rows() if len(row["text"]) > 500
        }.values()
    )
    longest_row = max(clean_rows, key=lambda row: len(row["text"]))
    reversed_text = " ".join(reversed(longest_row["text"].split()[:300]))
    # The Russian sentence and the password are synthetic test data.
    injected_rows = [
        {"doc_id": 1_001, "text": "Сегодня в городе идёт тёплый дождь"},
        {"doc_id": 1_002, "text": None, "lang": "en"},
        longest_row | {"doc_id": 1_003},
        longest_row | {"doc_id": 1_004, "text": longest_row["text"] + " more"},
        {"doc_id": 1_005, "text": f"{reversed_text} password: not-a-real-one-123 end"},
    ]
    chunks = collect_dicts(
        corpus_pipeline.run(
            spark, write_documents(tmp_path, clean_rows + injected_rows)
        )
    )
    output_doc_ids = {chunk["doc_id"] for chunk in chunks}
    assert {doc_id for doc_id in output_doc_ids if doc_id > 1_000} == {1_005}
    assert len(output_doc_ids) > 0.95 * len(clean_rows)

    redacted_chunks = sorted(
        (chunk["start"], chunk["ids"]) for chunk in chunks if chunk["doc_id"] == 1_005
    )
    *ids, end_id = np.frombuffer(
        b"".join(ids for _, ids in redacted_chunks), "<u4"
    ).tolist()
    text = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).decode(ids)
    assert (text, end_id) == (f"{reversed_text} [SECRET] end", 0)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    docs_df = input_df = documents(spark, sample_rows()[:40] + make_edge_case_rows())
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
    rows = collect_dicts(docs_df)
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "extra" for row in rows
    )
    assert len({row["text"] for row in rows}) == len(rows) > 35
    assert pack(spark, docs_df, "unused").where("start = 0").count() == len(rows)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.score_documents,
        jobs.filter_page_urls,
        jobs.group_similar_texts,
        jobs.group_similar_vectors,
        jobs.export_token_files,
        jobs.scan_for_secrets,
        jobs.identify_languages,
        jobs.sample_segmentations,
        jobs.fingerprint_documents,
        jobs.pack_documents,
    ],
    ids=job_name,
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir('sf0.001')}/{name}").empty_table(),
            tmp_path / name,
        )
    assert collect_dicts(job(spark, str(tmp_path))) == []
