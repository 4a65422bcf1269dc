import math
import random
import string
import zlib
from collections import Counter

import pytest

from jobtide.llm import jobs
from jobtide.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    make_document_rows,
    sample_rows,
    write_documents,
)
from tests.support import collect_dicts


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, make_document_rows(texts)).select(
        "doc_id", identifier.identify("text").alias("v")
    )
    return [
        row["v"]
        for row in sorted(collect_dicts(predictions_df), key=lambda row: row["doc_id"])
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.train(
        documents(spark, sample_rows()), sample_per_language=40
    )


def test_held_out_documents_are_identified_without_their_labels(spark, tmp_path):
    rows = sample_rows(scale="sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    result_df = jobs.identify_languages(spark, write_documents(tmp_path, masked_rows))
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean>"
    )
    predictions = collect_dicts(result_df)
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(rows) and {row["doc_id"] for row in held_out} == set(
        true_labels
    )
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "hidden" for row in predictions
    )
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(true_labels)
    assert sum(row["rejected"] for row in predictions) <= 0.002 * len(rows)


def test_predictions_match_tf_idf_cosine_reference_for_300_languages(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ngrams = (
            w[i : i + n]
            for w in padded
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def vectorize(text):
        weights = {
            ngram: (1 + math.log(term_freq))
            * (1 + math.log(301 / (1 + doc_freq[ngram])))
            for ngram, term_freq in count_ngrams(text).items()
        }
        return Counter(
            {g: weight / math.hypot(*weights.values()) for g, weight in weights.items()}
        )

    # The alphabet is small enough that the n-grams have no hash collisions.
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd ", k=40)) for _ in range(320)]
    train_texts, test_texts = texts[:300], texts[300:]
    doc_freq = Counter(ngram for text in train_texts for ngram in count_ngrams(text))
    rows = [{"text": text, "lang": f"{i:03}"} for i, text in enumerate(train_texts)]
    identifier = LanguageIdentifier.train(documents(spark, rows))
    centroids = list(map(vectorize, train_texts))
    for vector, prediction in zip(
        map(vectorize, test_texts),
        predict_languages(spark, identifier, test_texts),
        strict=True,
    ):
        similarities = [
            sum(vector[ngram] * centroid[ngram] for ngram in vector)
            for centroid in centroids
        ]
        assert int(prediction["lang_pred"]) == similarities.index(max(similarities))
        assert prediction["score"] == pytest.approx(max(similarities), abs=1e-5)


def test_out_of_distribution_texts_are_rejected_but_report_nearest_language(
    spark, identifier
):
    rng = random.Random(0)
    # Synthetic test data: random letters and sentences in languages outside the training set.
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(200)
    )
    texts = [noise, "Сегодня в городе идёт тёплый дождь", "今天城里下着温暖的雨"]
    for prediction in predict_languages(spark, identifier, texts):
        assert prediction["rejected"] and prediction["lang_pred"] in {
            "de",
            "en",
            "es",
            "fr",
        }


def test_texts_without_letters_are_undetermined(spark, identifier):
    expected = {"lang_pred": "und", "score": 0.0, "rejected": True}
    assert (
        predict_languages(spark, identifier, [None, "", " \n", "12 + 3 = ½ 🦜"])
        == [expected] * 4
    )


def test_long_text_is_not_truncated(spark, identifier):
    german_text = max(
        (row["text"] for row in sample_rows() if row["lang"] == "de"), key=len
    )
    short_pred, long_pred = predict_languages(
        spark, identifier, [german_text, "1 " * (2**19 - 500) + german_text]
    )
    assert long_pred == short_pred | {
        "score": pytest.approx(short_pred["score"], abs=1e-6)
    }
    assert long_pred["lang_pred"] == "de"


def test_drop_rejected_preserves_columns_and_duplicate_rows(spark, identifier):
    valid_row = sample_rows()[1] | {"doc_id": None, "lang": None}
    docs_df = documents(spark, [valid_row, valid_row, *make_edge_case_rows()])
    accepted_df = identifier.drop_rejected(docs_df)
    texts = [row["text"] for row in collect_dicts(accepted_df)]
    assert accepted_df.columns == docs_df.columns
    assert texts.count(valid_row["text"]) == 2 and None not in texts and "" not in texts


def test_ties_are_broken_alphabetically_by_language(spark):
    rows = [{"text": "the same words", "lang": lang} for lang in ("y", "x")] + [
        {"lang": "a"}
    ]
    (prediction,) = predict_languages(
        spark, LanguageIdentifier.train(documents(spark, rows)), ["the same words"]
    )
    assert prediction == {
        "lang_pred": "x",
        "score": pytest.approx(1),
        "rejected": False,
    }


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    untrained = LanguageIdentifier.train(
        documents(spark, make_document_rows(["no label"]))
    )
    assert predict_languages(spark, untrained, ["words", None]) == [
        {"lang_pred": "und", "score": 0.0, "rejected": rejected}
        for rejected in (False, True)
    ]
