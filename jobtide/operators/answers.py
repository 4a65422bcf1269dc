"""Answers to job market questions, grounded in the open advertisements.

No text is generated. A ``count`` or ``top`` question is answered by aggregating all ads that match
its filters, and a ``similar`` question by quoting the nearest matches. Every answer cites ads. Each
cited ad is then validated against the conditions in the question text, and the fraction of
conditions met is the answer's faithfulness.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobtide.functions.expressions import (
    first_match,
    literal,
    string_literals,
    aliased_columns,
)
from jobtide.functions.numbers import ratio
from jobtide.functions.text import fold_case, redact_contacts, split_sentences, words
from jobtide.operators.joins import lookup
from jobtide.operators.marts import FACTS, fact_values
from jobtide.operators.questions import QUESTION_STOP_WORDS, IS_SUPPORTED
from jobtide.operators.retrieval import retrieve_hybrid_evidence, retrieve_evidence
from jobtide.operators.search import FILTERS, SEARCHED_FIELDS, SavedSearches, has_filter
from jobtide.operators.skills import extract_skills
from jobtide.operators.word_index import WordIndex
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

REFUSAL_MESSAGE = (
    "The stored advertisements do not hold enough evidence to answer this question."
)

DEFAULT_TOP_N = 5
EXAMPLES_PER_COUNT = 5

_IS_SIMILAR = "question_kind = 'similar'"

_AD_TEXT = fold_case(
    "concat_ws(' ', source_job_id, title, description, employer_name, locations.municipality, "
    + ", ".join(FACTS.values())
    + ")"
)


def prepare_text_questions(
    questions: DataFrame, parsed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Prepare saved searches using their ``parsed`` text. Saved filters take precedence.

    Count and ranking questions use all parsed filters, and any remaining words become the topic.
    All other questions search for similar ads at the requested experience level.
    """
    is_aggregate = "read.question_kind IN ('count', 'top')"
    saved_filters = (name for name in FILTERS if name != "experience_level")
    parsed_by_text = parsed.selectExpr("question_text", "struct(*) AS read")
    merged_questions = lookup(
        questions, parsed_by_text, "question_text", "left"
    ).select(
        "question_id",
        "question_text",
        "embedding",
        *(
            f"read.{name}"
            for name in ("group_by", "top_n", "experience_level", "unexplained")
        ),
        *aliased_columns(
            question_kind=f"IF({is_aggregate}, read.question_kind, 'similar')",
            **{
                name: f"nvl({name}, IF({is_aggregate}, read.{name}, NULL))"
                for name in saved_filters
            },
        ),
    )
    topic = expr(f"IF({_IS_SIMILAR}, topic, unexplained)")
    return _with_skills_and_topic(merged_questions, catalog, ignored="''").withColumn(
        "topic", topic
    )


def prepare_parsed_questions(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prepare questions already parsed into columns. Only ``similar`` questions get a topic."""
    return _with_skills_and_topic(
        questions, catalog, ignored=f"IF({_IS_SIMILAR}, '', question_text)"
    )


def answer_questions(
    questions: DataFrame,
    ads: DataFrame,
    embeddings: DataFrame,
    catalog: DataFrame,
    scratch: Folder,
    index: WordIndex | None = None,
) -> DataFrame:
    """Return each prepared question's answer, citations and faithfulness, or its refusal reason.

    ``ads`` is a materialized table of enriched open ads, and ``embeddings`` holds their valid
    embeddings. A similar ad is cited if it matches a named skill or the topic, and its citation
    lists any missing terms. An aggregate question is refused unless its cited ads meet every
    condition. Contact data is redacted. If a word ``index`` is given, similar ads are retrieved by
    hybrid keyword and vector search.
    """
    questions = materialize(questions, scratch)
    # Questions with the same filters share one search.
    search_id = f"sha2(to_json(struct({', '.join(FILTERS)})), 256)"
    supported = questions.where(IS_SUPPORTED).select(
        "*", *aliased_columns(search_id=search_id)
    )
    searches = supported.selectExpr("search_id AS question_id", *FILTERS).distinct()
    searchable_ads = ads.select("source_job_id", *SEARCHED_FIELDS)
    matches = SavedSearches(searches, catalog, True, scratch).matches(
        searchable_ads, scratch=scratch
    )
    matches = materialize(matches.toDF("search_id", "source_job_id"), scratch)

    citations = (
        _select_example_ads(supported.where("question_kind = 'count'"), matches)
        .unionByName(
            _get_top_values(supported.where("question_kind = 'top'"), matches, ads),
            True,
        )
        .unionByName(
            _retrieve_similar_ads(
                supported.where(_IS_SIMILAR), matches, embeddings, index, scratch
            ),
            True,
        )
    )
    totals = matches.groupBy("search_id").agg(*aliased_columns(matching_ads="count(*)"))
    totals = supported.select("question_id", "search_id").join(totals, "search_id")
    return _compose_answers(
        questions.join(totals, "question_id", "left"),
        _validate_citations(materialize(citations, scratch), questions, ads),
    )


def _with_skills_and_topic(
    questions: DataFrame, catalog: DataFrame, ignored: str
) -> DataFrame:
    """Add the matched catalogue skills as ``named_skills`` and the remaining keywords as ``topic``."""
    texts = questions.selectExpr(
        "question_id AS source_job_id", "question_text AS title", "'' AS description"
    )
    skills = (
        extract_skills(texts, catalog)
        .groupBy(*aliased_columns(question_id="source_job_id"))
        .agg(
            *aliased_columns(
                found="collect_set(canonical_skill_name)",
                spelled="collect_set(evidence_text)",
            )
        )
    )
    excluded_words = words(f"concat_ws(' ', spelled, experience_level, {ignored})")
    topic = f"array_except({words('question_text')}, {excluded_words} || array({string_literals(QUESTION_STOP_WORDS)}))"
    return questions.join(skills, "question_id", "left").select(
        *questions.columns,
        *aliased_columns(named_skills="sort_array(nvl(found, array()))", topic=topic),
    )


def _select_example_ads(questions: DataFrame, matches: DataFrame) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY search_id ORDER BY source_job_id)"
    examples = matches.select("*", *aliased_columns(place=rank)).where(
        f"place <= {EXAMPLES_PER_COUNT}"
    )
    return examples.join(
        questions.select("question_id", "search_id"), "search_id"
    ).drop("search_id")


def _get_top_values(
    questions: DataFrame, matches: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return the most frequent values in all matching ads, each with its count and one ad to cite."""
    limit = f"nvl(top_n, {DEFAULT_TOP_N})"
    max_limit = questions.selectExpr(f"nvl(max({limit}), 0)").first()[0]
    ranking_keys = ["search_id", "group_by"]
    rank = "row_number() OVER (PARTITION BY search_id, group_by ORDER BY ad_count DESC, value)"
    return (
        lookup(matches, questions.select(*ranking_keys).distinct(), "search_id")
        .join(ads, "source_job_id")
        .select(
            *ranking_keys,
            "source_job_id",
            *aliased_columns(value=f"explode({fact_values('group_by')})"),
        )
        .groupBy(*ranking_keys, "value")
        .agg(*aliased_columns(ad_count="count(*)", source_job_id="min(source_job_id)"))
        .select("*", *aliased_columns(place=rank))
        .where(f"place <= {max_limit}")
        .join(questions.select("question_id", "top_n", *ranking_keys), ranking_keys)
        .where(f"place <= {limit}")
        .select("question_id", "place", "source_job_id", "value", "ad_count")
    )


def _retrieve_similar_ads(
    questions: DataFrame,
    matches: DataFrame,
    embeddings: DataFrame,
    index: WordIndex | None,
    scratch: Folder,
) -> DataFrame:
    questions_with_filters = questions.where(has_filter(questions)).select(
        "question_id", "search_id"
    )
    candidates = lookup(matches, questions_with_filters, "search_id")
    embeddings = materialize(embeddings, scratch)
    if index:
        evidence = retrieve_hybrid_evidence(
            questions, embeddings, index, candidates, scratch=scratch
        )
    else:
        evidence = retrieve_evidence(questions, embeddings, candidates)
    sufficient_evidence = evidence.where("NOT insufficient_evidence")
    return sufficient_evidence.selectExpr(
        "question_id", "evidence_rank AS place", "source_job_id"
    )


def _validate_citations(
    citations: DataFrame, questions: DataFrame, ads: DataFrame
) -> DataFrame:
    """Add each citation's formatted ``line``, ``support`` score and ``is_relevant`` flag."""
    conditions = questions.selectExpr(
        "question_id",
        "question_kind",
        "named_skills",
        "topic",
        "experience_level AS asked_level",
    )
    # A check evaluates to null if the question does not specify that condition.
    checks = {
        "has_level": "lower(asked_level) = lower(experience_level)",
        "has_skill": "IF(size(named_skills) > 0, arrays_overlap(named_skills, skills), NULL)",
        "has_topic": "IF(size(topic) > 0, size(absent) = 0, NULL)",
    }
    applicable_checks = f"array_compact(array({', '.join(checks)}))"
    pass_rate = ratio(
        f"size(array_remove({applicable_checks}, false))", f"size({applicable_checks})"
    )
    word_overlap = f"size(array_intersect({words('sentence')}, topic || {words('string(named_skills)')}))"
    scored_sentences = f"transform({split_sentences('description')}, (sentence, i) -> ({word_overlap}, -i, sentence))"
    missing_terms = (
        "array_join(absent || IF(NOT has_skill, named_skills, array()), ', ')"
    )
    line = f"""concat_ws(' ',
        nvl(value || ': ' || ad_count || ', such as', concat_ws(', ', title, employer)),
        IF({_IS_SIMILAR}, '"' || array_max({scored_sentences}).sentence || '"', NULL),
        '[' || source_job_id || ']',
        '(does not mention ' || nullif({missing_terms}, '') || ')'
    )"""
    return (
        citations.join(conditions, "question_id")
        .join(ads.select("*", *aliased_columns(ad_text=_AD_TEXT)), "source_job_id")
        .select(
            "*",
            *aliased_columns(
                absent="filter(topic, word -> NOT contains(ad_text, rtrim('s', word)))"
            ),
        )
        .select("*", *aliased_columns(**checks))
        .select(
            *citations.columns,
            *aliased_columns(
                line=redact_contacts(line)[0],
                support=f"nvl({pass_rate}, 1)",
                is_relevant=f"NOT {_IS_SIMILAR} OR nvl(greatest(has_skill, has_topic), true)",
            ),
        )
    )


def _compose_answers(questions: DataFrame, validated_citations: DataFrame) -> DataFrame:
    value_count = f"struct({redact_contacts('value')[0]} AS value, ad_count)"
    citation_struct = (
        f"struct(place, source_job_id AS ad, line, {value_count} AS figure)"
    )
    citations = validated_citations.groupBy("question_id").agg(
        *aliased_columns(
            cited=f"sort_array(collect_list({citation_struct}) FILTER (WHERE is_relevant))",
            support="round(avg(support) FILTER (WHERE is_relevant), 4)",
        )
    )
    refusal_rules = {
        "unsupported_question": f"NOT {IS_SUPPORTED}",
        "no_evidence": "cited IS NULL AND question_kind != 'count'",
        "weak_support": f"size(nvl(cited, array(NULL))) = 0 OR NOT {_IS_SIMILAR} AND support < 1",
    }
    heading = (
        f"IF({_IS_SIMILAR}, NULL, 'Matching open vacancies: ' || nvl(matching_ads, 0))"
    )
    return (
        questions.join(citations, "question_id", "left")
        .select("*", *aliased_columns(refusal_reason=first_match(refusal_rules)))
        .selectExpr(
            "question_id",
            "question_text",
            "question_kind",
            "refusal_reason IS NULL AS answered",
            "refusal_reason",
            rf"IF(answered, concat_ws('\n', {heading}, cited.line), {literal(REFUSAL_MESSAGE)}) AS answer",
            "IF(answered, nvl(matching_ads, 0), NULL) AS ad_count",
            "IF(answered AND question_kind = 'top', cited.figure, array()) AS top_values",
            "nvl(IF(answered, array_distinct(cited.ad), NULL), array()) AS cited_job_ids",
            "IF(answered, support, NULL) AS faithfulness",
        )
    )
