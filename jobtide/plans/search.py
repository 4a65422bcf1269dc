"""Saved searches, question answering and answer validation over the open ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from jobtide.operators import answers, claims, retrieval
from jobtide.operators.questions import (
    parse_questions,
    get_known_entities,
    measure_agreement,
)
from jobtide.operators.search import SEARCHED_FIELDS, SavedSearches
from jobtide.operators.vector_index import INDEXED_ADS, ClusteredAds
from jobtide.operators.word_index import WordIndex
from jobtide.plans.warehouse import build_enriched_ads, read_ads
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import TableStore
from jobtide.sources.tables import (
    AD_VECTORS,
    CURRENT_ADS,
    DRAFT_ANSWERS,
    MARKET_QUESTIONS,
    SEARCH_QUESTIONS,
    SKILL_CATALOG,
)

ANSWER_VERDICTS = "answer_verdicts"
ANSWER_EVALUATION = "answer_evaluation"
INTERPRETED_QUESTIONS = "interpreted_questions"
INTERPRETATION_AGREEMENT = "interpretation_agreement"
EVALUATION_ANSWERS = "evaluation_answers"

# Natural-language questions that every version must be able to answer with citations.
EVALUATION_QUESTIONS = (
    "Which skills are most requested for Data Engineers?",
    "Which locations have the most English-friendly AI vacancies?",
    "Which roles appear suitable for graduates?",
)


def search_open_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open ads that match all filters of each saved search."""
    return _matches(spark, data_dir, "title", "employer_name", "publication_date")


def retrieve_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's five most similar open ads after filtering, or flag insufficient evidence."""
    questions = SEARCH_QUESTIONS.read(spark, data_dir)
    ad_vectors = materialize(_open_ad_vectors(spark, data_dir))
    return retrieval.retrieve_evidence(questions, ad_vectors, _matches(spark, data_dir))


def build_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of the open ads' masked text and return each word's ad count."""
    with TableStore(spark, output_dir).transaction() as tables:
        return WordIndex.of_open_ads(CURRENT_ADS.read(spark, data_dir), tables).words


def hybrid_retrieve_evidence(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return each question's top five open ads after filtering, using keyword and vector search.

    If ``index_dir`` is set, keyword search uses the index written by :func:`build_word_index`.
    """
    questions = SEARCH_QUESTIONS.read(spark, data_dir)
    with scratch_folder(spark, "hybrid") as scratch:

        def load_or_build_word_index() -> WordIndex:
            if index_dir:
                return WordIndex.load(TableStore(spark, index_dir).snapshot())
            return _word_index(spark, data_dir, scratch.path)

        retrieval_inputs = run_concurrently(
            spark,
            lambda: materialize(_open_ad_vectors(spark, data_dir), scratch),
            load_or_build_word_index,
            lambda: materialize(_matches(spark, data_dir, scratch=scratch), scratch),
        )
        return materialize(
            retrieval.retrieve_hybrid_evidence(
                questions, *retrieval_inputs, scratch=scratch
            )
        )


def build_evidence_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a vector index of the open ads for later searches and return each ad's index cell."""
    with TableStore(spark, output_dir).transaction() as tables:
        ClusteredAds.build(_open_ad_vectors(spark, data_dir)).save(tables)
    return tables.read(INDEXED_ADS).select("source_job_id", "cell")


def approx_retrieve_evidence(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run approximate nearest-neighbour search on all open ads, trading a little recall for speed.

    If ``index_dir`` is set, the index written by :func:`build_evidence_index` is used without
    rebuilding, so the search covers the ads that were open when it was built or last refreshed.
    """
    if index_dir:
        index = ClusteredAds.load(TableStore(spark, index_dir).snapshot())
    else:
        index = ClusteredAds.build(_open_ad_vectors(spark, data_dir))
    return index.search(SEARCH_QUESTIONS.read(spark, data_dir))


def grounded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved question's text and answer it with citations and a score, or refuse it."""
    saved_questions = SEARCH_QUESTIONS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    with scratch_folder(spark, "answers") as scratch:
        ads = materialize(build_enriched_ads(spark, data_dir, scratch), scratch)
        parsed = materialize(
            parse_questions(saved_questions, get_known_entities(ads, catalog)), scratch
        )
        with TableStore(spark, scratch.path).transaction() as tables:
            index = WordIndex.build(ads.where("active_status"), tables)
        return _answers(
            data_dir,
            answers.prepare_text_questions(saved_questions, parsed, catalog),
            ads,
            scratch,
            index,
        )


def answer_market_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer parsed questions with counts, rankings or similar ads, and refuse unsupported types."""
    parsed = MARKET_QUESTIONS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    with scratch_folder(spark, "answers") as scratch:
        ads = materialize(
            build_enriched_ads(spark, data_dir, scratch).where("active_status"), scratch
        )
        return _answers(
            data_dir, answers.prepare_parsed_questions(parsed, catalog), ads, scratch
        )


def interpret_market_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the text of each market question into a question type, grouping and filters.

    Writes ``interpreted_questions``, ``interpretation_agreement`` (agreement with the source
    table's pre-parsed columns) and ``evaluation_answers`` (answers to ``EVALUATION_QUESTIONS``).
    """
    reference_questions = MARKET_QUESTIONS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    eval_questions = spark.range(1).select(posexplode(lit(list(EVALUATION_QUESTIONS))))
    eval_questions = eval_questions.selectExpr(
        "bigint(pos) AS question_id",
        "col AS question_text",
        "CAST(NULL AS ARRAY<FLOAT>) AS embedding",
    )
    texts = reference_questions.select("question_text").union(
        eval_questions.select("question_text")
    )
    with (
        scratch_folder(spark, "questions") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        ads = materialize(build_enriched_ads(spark, data_dir, scratch), scratch)
        parsed = parse_questions(texts, get_known_entities(ads, catalog)).drop(
            "unexplained"
        )
        parsed = tables.replace(INTERPRETED_QUESTIONS, parsed)
        prepared_questions = answers.prepare_parsed_questions(
            eval_questions.join(parsed, "question_text"), catalog
        )
        run_concurrently(
            spark,
            lambda: tables.replace(
                INTERPRETATION_AGREEMENT, measure_agreement(parsed, reference_questions)
            ),
            lambda: tables.replace(
                EVALUATION_ANSWERS, _answers(data_dir, prepared_questions, ads, scratch)
            ),
        )
    return parsed


def detect_unsupported_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each claim in the draft answers against its cited ad and the question's filters.

    Writes the results to ``answer_verdicts`` and the totals to ``answer_evaluation``.
    """
    drafts = DRAFT_ANSWERS.read(spark, data_dir)
    questions = MARKET_QUESTIONS.read(spark, data_dir)
    with (
        scratch_folder(spark, "claims") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        verdicts = claims.evaluate_drafts(
            drafts, questions, build_enriched_ads(spark, data_dir, scratch)
        )
        verdicts = tables.replace(ANSWER_VERDICTS, verdicts)
        tables.replace(ANSWER_EVALUATION, claims.summarise_verdicts(verdicts))
    return verdicts


def _answers(
    data_dir: str,
    questions: DataFrame,
    ads: DataFrame,
    scratch: Folder,
    index: WordIndex | None = None,
) -> DataFrame:
    spark = ads.sparkSession
    ads = ads.where("active_status")
    catalog = SKILL_CATALOG.read(spark, data_dir)
    vectors = _open_ad_vectors(spark, data_dir)
    answers_df = answers.answer_questions(
        questions, ads, vectors, catalog, scratch, index
    )
    return materialize(answers_df).orderBy("question_id")


def _matches(
    spark: SparkSession, data_dir: str, *fields: str, scratch: Folder | None = None
) -> DataFrame:
    questions = SEARCH_QUESTIONS.read(spark, data_dir)
    catalog = SKILL_CATALOG.read(spark, data_dir)
    ads = read_ads(spark, data_dir, *SEARCHED_FIELDS, *fields, only_open=True)
    searches = SavedSearches(questions, catalog, scratch=scratch)
    return searches.matches(ads, "source_job_id", *fields, scratch=scratch)


def _word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> WordIndex:
    with TableStore(spark, output_dir).transaction() as tables:
        ads = read_ads(spark, data_dir, "title", "description", only_open=True)
        return WordIndex.build(ads, tables)


def _open_ad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = AD_VECTORS.read(spark, data_dir)
    current = CURRENT_ADS.read(spark, data_dir)
    return retrieval.get_open_ad_vectors(vectors, current)
