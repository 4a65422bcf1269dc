"""Validation of the claims in draft answers against the advertisements they cite.

Each claim is checked only against its own ad and question, which avoids enumerating a question's
candidate ads.
"""

from pyspark.sql import DataFrame

from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.functions.numbers import ratio
from jobtide.functions.text import clean, fold_case
from jobtide.operators.joins import lookup, salted_join
from jobtide.operators.marts import fact_values
from jobtide.operators.search import passes, with_search_columns, build_filter_struct

VERDICTS = ("unknown_ad", "closed_ad", "off_question", "supported", "unsupported")


def evaluate_drafts(
    drafts: DataFrame, questions: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return each draft's ordered claim verdicts, fraction of supported claims and acceptance flag.

    ``ads`` holds enriched ads, both open and closed. A draft with no claims has null faithfulness
    and is not accepted.
    """
    is_candidate = passes(f"exists(skills, name -> {fold_case('name')} = wanted.skill)")
    is_supported = f"""IF(field = 'quote',
        contains(_title, stated) OR contains(_description, stated),
        exists({fact_values("field")}, fact -> {fold_case("fact")} = stated)
    )"""
    verdict_conditions = (
        "active_status IS NULL",
        "NOT active_status",
        f"wanted IS NULL OR ({is_candidate}) IS NOT TRUE",
        is_supported,
    )
    verdict = first_match(
        dict(zip(VERDICTS, verdict_conditions)), otherwise=f"'{VERDICTS[-1]}'"
    )
    filters = questions.select(
        "question_id", *aliased_columns(wanted=build_filter_struct(questions))
    )
    # Uppercase cities to match their stored form, since uppercasing changes some letters' spelling.
    normalised_value = fold_case(clean("IF(field = 'city', upper(value), value)"))
    verdicts_by_answer = (
        drafts.selectExpr(
            "answer_id", "question_id", "posexplode(claims) AS (place, claim)"
        )
        .select("answer_id", "question_id", "place", "claim.*")
        .select("*", *aliased_columns(stated=normalised_value))
        .transform(salted_join, with_search_columns(ads), "source_job_id")
        .transform(lookup, filters, "question_id", "left")
        .groupBy("answer_id")
        .agg(
            *aliased_columns(
                judged=f"sort_array(collect_list(struct(place, {verdict} AS verdict)))"
            )
        )
    )
    supported_count = "size(filter(claim_verdicts, verdict -> verdict = 'supported'))"
    return (
        drafts.join(verdicts_by_answer, "answer_id", "left")
        .selectExpr(
            "answer_id", "question_id", "nvl(judged.verdict, array()) AS claim_verdicts"
        )
        .select(
            "*",
            *aliased_columns(
                faithfulness=ratio(supported_count, "size(claim_verdicts)")
            ),
        )
        .select("*", *aliased_columns(accepted="faithfulness <=> 1D"))
    )


def summarise_verdicts(evaluated_drafts: DataFrame) -> DataFrame:
    """Return a single row with the draft acceptance rate and the claim count for each verdict."""
    claim_counts = {
        f"{verdict}_claims": f"nvl(sum(size(filter(claim_verdicts, v -> v = '{verdict}'))), 0)"
        for verdict in VERDICTS
    }
    accepted_share = ratio("count_if(accepted)", "count(*)")
    return evaluated_drafts.agg(
        *aliased_columns(
            answer_count="count(*)", accepted_share=accepted_share, **claim_counts
        )
    )
