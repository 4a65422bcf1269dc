"""Test parsing of natural-language questions."""

import pyarrow as pa

from jobtide.operators.questions import parse_questions, get_known_entities
from jobtide.operators.staging import with_ad_fields
from jobtide.plans import search
from jobtide.sources.store import TableStore
from jobtide.sources.tables import CURRENT_ADS, SKILL_CATALOG
from tests.support import (
    make_current_ad,
    collect_dicts,
    make_df,
    read_tables,
    result_columns,
)

EXPECTED_PARSES = {
    "Which skills are most requested for Data Engineers?": (
        "top; group_by skills; role_family Data Engineering"
    ),
    "Which locations have the most English-friendly AI vacancies?": (
        "top; group_by city; working_language English; role_family Applied AI"
    ),
    "Which roles appear suitable for graduates?": (
        "top; group_by role_family; experience_level Graduate"
    ),
    "Top 3 companies in Analytics": "top; group_by employer; top_n 3; role_family Analytics",
    "How many jobs at Made in Bay Ltd in Nowhere are open?": (
        "count; employer Made in Bay Ltd; municipality Nowhere"
    ),
    "How many  senior zeqpp vacancies are there in English?": (
        "count; working_language English; skill Zeq++; experience_level Senior"
    ),
    "How many Bay ads at Unheard Of are open?": "count; employer Unheard Of; municipality Bay",
    "Are there advertisements that mention Zeq++?": "count; keyword Zeq++",
    "Which vacancies asking for Lumvek BI are closest to work in Bay?": "similar; skill Lumvek BI",
    "Which cities are most common among vacancies asking for .Orv? Name 2.": (
        "top; group_by city; top_n 2; skill .Orv"
    ),
    "Which salaries are most common among vacancies in Bay?": "unsupported",
    "How many vacancies in Bay will there be in ten years?": "unsupported",
    "How many employers are there?": "unsupported",
    "": "unsupported",
}


def test_parses_question_kinds_filters_and_entities_in_any_order(spark):
    ad = make_current_ad(
        "a",
        employer={"name": "Made in Bay Ltd"},
        workLocations=[{"municipality": "Bay"}],
    )
    ads_df = with_ad_fields(
        make_df(spark, CURRENT_ADS, [ad]), "employer_name", "locations"
    )
    skills = {"Zeq": [], "Zeq++": ["zeqpp"], "Lumvek BI": ["Lumvek"], "Open": []}
    catalog = [
        {"canonical_skill_name": name, "aliases": aliases}
        for name, aliases in skills.items()
    ]
    entities = get_known_entities(ads_df, make_df(spark, SKILL_CATALOG, catalog))
    questions_df = spark.createDataFrame(
        pa.table({"question_text": list(EXPECTED_PARSES)})
    )
    actual_parses = {
        row.pop("question_text"): "; ".join(
            [
                row.pop("question_kind"),
                *(f"{k} {v}" for k, v in row.items() if v is not None),
            ]
        )
        for row in collect_dicts(
            parse_questions(questions_df, entities).drop("unexplained")
        )
    }
    assert actual_parses == EXPECTED_PARSES


def test_sample_questions_match_reference_parses_and_evaluation_questions_are_answered(
    spark, data_dirs, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    questions = read_tables(data_dirs["sample"])["market_questions"]
    result_df = search.interpret_market_questions(
        spark, data_dirs["sample"], store.root
    )
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == result_columns()["interpret_market_questions"]
    )
    parses_by_text = {row.pop("question_text"): row for row in collect_dicts(result_df)}
    group_by_fields = (
        "city employer role_family experience_level working_language skills".split()
    )
    unsupported_count = 0
    for question in questions:
        row = parses_by_text[question["question_text"]]
        if (
            question["question_kind"] in ("count", "similar")
            or question["group_by"] in group_by_fields
        ):
            assert (
                str(row).lower() == str({name: question[name] for name in row}).lower()
            )
        else:
            assert row == dict.fromkeys(row) | {"question_kind": "unsupported"}
            unsupported_count += 1
    [agreement] = collect_dicts(store.read(search.INTERPRETATION_AGREEMENT))
    assert list(agreement.values()) == [
        len(questions),
        1,
        unsupported_count,
        unsupported_count,
    ]
    answers = collect_dicts(store.read(search.EVALUATION_ANSWERS))
    assert len(answers) == 3 and all(
        row["answered"] and row["cited_job_ids"] for row in answers
    )
