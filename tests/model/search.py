"""Brute-force reference model for search: compares every question with every ad."""

import math
from collections import Counter

import regex

from tests.model import history, warehouse
from tests.model import values as v

_FILTERS = (
    """source_job_id employer municipality keyword working_language skill role_family
    experience_level""".split()
)


def _get_filters(question):
    return {name: question[name] for name in _FILTERS if question.get(name) is not None}


def _with_skills(ad, tables):
    return ad | {
        "skills": [
            skill[1] for skill in warehouse.find_skills(ad, tables["skill_catalog"])
        ]
    }


def _matches_filter(ad, name, filter_value):
    if name == "source_job_id":
        return ad[name] == filter_value
    ad_values = {
        "employer": [ad["employer_name"]],
        "municipality": [location[2] for location in ad["places"]],
        "keyword": [ad["title"], ad["description"]],
        "skill": ad["skills"],
    }.get(name, [ad.get(name)])
    ad_values = [value.lower() for value in ad_values if value is not None]
    if name in ("keyword", "working_language"):
        return any(filter_value.lower() in value for value in ad_values)
    return filter_value.lower() in ad_values


def filter_matching_ads(question, ads):
    filters = _get_filters(question).items()
    return [
        ad
        for ad in ads
        if all(_matches_filter(ad, name, value) for name, value in filters)
    ]


def _get_open_ads(tables):
    return [_with_skills(ad, tables) for ad in warehouse.ads(tables) if ad["open"]]


def search_open_vacancies(tables):
    ads = _get_open_ads(tables)
    return [
        (
            question["question_id"],
            *v.select_columns(ad, "source_job_id title employer_name publication_date"),
        )
        for question in filter(_get_filters, tables["search_questions"])
        for ad in filter_matching_ads(question, ads)
    ]


def stream_vacancy_alerts(tables):
    for job_id, events in history.versions(tables).items():
        ads = [
            _with_skills(event | warehouse.parse_ad(event["payload"]), tables)
            for event in filter(history.is_open, events)
        ]
        for question in filter(_get_filters, tables["search_questions"]):
            for ad in filter_matching_ads(question, ads)[:1]:
                yield question["question_id"], job_id, ad["event_id"], ad["ingested_at"]


def cosine_similarity(left, right):
    for vector in (left, right):
        if (
            not vector
            or not any(vector)
            or not all(x is not None and x - x == 0 for x in vector)
        ):
            return -1
    if len(left) != len(right):
        return -1
    return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


def retrieve_evidence(tables, use_filters=True):
    ads = _get_open_ads(tables)
    vectors = {row["source_job_id"]: row["embedding"] for row in tables["ad_vectors"]}
    for question in tables["search_questions"]:
        ids = [
            ad["source_job_id"]
            for ad in (filter_matching_ads(question, ads) if use_filters else ads)
        ]
        scored = sorted(
            (-cosine_similarity(question["embedding"], vectors.get(job_id)), job_id)
            for job_id in ids
        )
        top_matches = [
            (job_id, -score) for score, job_id in scored[:5] if -score >= 0.5
        ]
        for rank, evidence in enumerate(top_matches, start=1):
            yield question["question_id"], rank, *evidence, False
        if not top_matches:
            yield question["question_id"], 0, None, None, True


def _words(*texts):
    return Counter(
        word.lower()
        for text in texts
        for word in regex.findall(r"[\p{L}\p{Nd}+#]+", text or "")
    )


def _tokenize_published_ads(tables):
    return {
        row[0]: _words(*row[1:3]) for row in warehouse.publish_open_vacancies(tables)
    }


def build_word_index(tables):
    return Counter(
        word for words in _tokenize_published_ads(tables).values() for word in words
    ).items()


def fused(bm25_scores, vector_scores, k=5):
    def reciprocal_rank(scores, job_id):
        num_higher = sum(
            round(score, 6) > round(scores[job_id], 6) for score in scores.values()
        )
        return 1 / (61 + num_higher)

    rrf_scores = {
        job_id: sum(
            reciprocal_rank(scores, job_id)
            for scores in (bm25_scores, vector_scores)
            if job_id in scores
        )
        for job_id in bm25_scores.keys() | vector_scores.keys()
    }
    top_ids = sorted(rrf_scores, key=lambda job_id: (-rrf_scores[job_id], job_id))[:k]
    return [
        (
            rank,
            job_id,
            bm25_scores.get(job_id),
            vector_scores.get(job_id),
            rrf_scores[job_id],
        )
        for rank, job_id in enumerate(top_ids, 1)
    ]


def hybrid_retrieve_evidence(tables):
    ads = _get_open_ads(tables)
    documents = _tokenize_published_ads(tables)
    doc_freqs = dict(build_word_index(tables))
    vectors = {row["source_job_id"]: row["embedding"] for row in tables["ad_vectors"]}
    total_words = sum(term_freqs.total() for term_freqs in documents.values())

    def bm25_term_score(word, term_freqs):
        idf = math.log(
            1 + (len(documents) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = 0.25 + 0.75 * term_freqs.total() / (total_words / len(documents))
        return idf * 2.2 * term_freqs[word] / (term_freqs[word] + 1.2 * length_norm)

    for question in tables["search_questions"]:
        bm25_scores = {}
        vector_scores = {}
        query_words = _words(question["question_text"])
        for job_id in (
            ad["source_job_id"] for ad in filter_matching_ads(question, ads)
        ):
            if matched_words := query_words.keys() & documents[job_id].keys():
                bm25_scores[job_id] = math.fsum(
                    bm25_term_score(word, documents[job_id]) for word in matched_words
                )
            if (
                similarity := cosine_similarity(
                    question["embedding"], vectors.get(job_id)
                )
            ) >= 0.5:
                vector_scores[job_id] = similarity
        for row in fused(bm25_scores, vector_scores) or [(0, None, None, None, None)]:
            yield question["question_id"], *row, not row[0]


def _verify_claim(claim, ad, question):
    if not ad:
        return "unknown_ad"
    if not ad["open"]:
        return "closed_ad"
    if not question or not filter_matching_ads(question, [ad]):
        return "off_question"
    value = (v.normalise_whitespace(claim["value"]) or "").lower()
    if claim["field"] == "quote":
        is_supported = any(
            value in (text or "").lower()
            for text in v.select_columns(ad, "title description")
        )
    else:
        is_supported = value in map(str.lower, ad["facts"].get(claim["field"], []))
    return "supported" if value and is_supported else "unsupported"


def detect_unsupported_answers(tables):
    ads = {ad["source_job_id"]: ad for ad in warehouse.build_enriched_ads(tables)}
    questions = {
        question["question_id"]: question for question in tables["market_questions"]
    }
    for draft in tables["draft_answers"]:
        verdicts = [
            _verify_claim(
                claim,
                claim and ads.get(claim["source_job_id"]),
                questions.get(draft["question_id"]),
            )
            for claim in draft["claims"] or []
        ]
        supported_ratio = (
            verdicts.count("supported") / len(verdicts) if verdicts else None
        )
        yield draft["answer_id"], draft[
            "question_id"
        ], verdicts, supported_ratio, supported_ratio == 1
