"""Test the market analyses against hand-computed results for seven synthetic ads."""

from datetime import date

import pytest

from jobtide.operators import market
from jobtide.plans.market import REPORT_SECTIONS
from jobtide.sources.tables import JOB_ADS
from tests.support import make_df, job_name, collect_tuples

DATA = "Data Engineering"
AI = "Applied AI"
VISION = "Computer Vision"
MONDAY, SUNDAY, NEXT_MONDAY, LATER = (date(2026, 3, day) for day in (2, 8, 9, 25))

ADS = [
    (
        1,
        "Junior Engineer",
        "Acme",
        "Nord",
        DATA,
        "English",
        ["SQL", "SQL"],
        MONDAY,
        True,
    ),
    (2, "Engineer", "Acme", None, DATA, "english", ["SQL", "dbt"], SUNDAY, True),
    (3, "Engineer", "Acme", "Unknown", DATA, "Veldrian", [], SUNDAY, True),
    (4, "GRADUATE", "Bolt", "Nord", DATA, "English", ["Go"], NEXT_MONDAY, False),
    (
        5,
        "Scientist",
        "Bolt",
        "Sør",
        AI,
        "Veldrian or English",
        ["dbt", None],
        LATER,
        True,
    ),
    (6, "Imaging", "Cato", "Sør", VISION, "English", ["C"], MONDAY, False),
    (7, "imaging", "Cato", "Nord", VISION, "English", ["C"], LATER, False),
]

FULL_AD_SCHEMA = (
    "job_id bigint, title string, employer string, city string, role_family string, "
    "working_language string, skills array<string>, publication_date date, active_status boolean"
)
TIMELINE_SCHEMA = (
    "job_id bigint, role_family string, title string, publication_date date"
)
TOTALS_SCHEMA = (
    "role_family string, total_advertisements bigint, active_advertisements bigint"
)


def get_ads_by_id(*ids):
    return [ADS[job_id - 1] for job_id in ids]


def make_timeline_row(job_id, *values):
    _, title, _, _, role_family, _, _, publication_date, _ = ADS[job_id - 1]
    return job_id, role_family, title, publication_date, *values


EXPECTED = {
    market.active_ads: (FULL_AD_SCHEMA, get_ads_by_id(5, 2, 3, 1)),
    market.english_ads: (FULL_AD_SCHEMA, get_ads_by_id(5, 1)),
    market.early_career_ads: (FULL_AD_SCHEMA, get_ads_by_id(4, 1)),
    market.active_by_role: (
        "role_family string, active_job_count bigint",
        [(DATA, 3), (AI, 1)],
    ),
    market.active_by_city: (
        "city string, active_job_count bigint",
        [("Unknown", 2), ("Nord", 1), ("Sør", 1)],
    ),
    market.skill_frequency: (
        "skill string, active_job_count bigint",
        [("SQL", 3), ("dbt", 2), (None, 1)],
    ),
    market.recurring_skills: (
        "skill string, active_job_count bigint",
        [("SQL", 3), ("dbt", 2)],
    ),
    market.compare_roles: (
        "role_family string, advertisement_count bigint, distinct_employers bigint, "
        "distinct_cities bigint",
        [(AI, 1, 1, 1), (DATA, 3, 1, 2)],
    ),
    market.status_by_role: (
        f"{TOTALS_SCHEMA}, inactive_advertisements bigint",
        [(AI, 1, 1, 0), (VISION, 2, 0, 2), (DATA, 4, 3, 1)],
    ),
    market.active_share_by_role: (
        f"{TOTALS_SCHEMA}, active_percentage double",
        [(AI, 1, 1, 100.0), (VISION, 2, 0, 0.0), (DATA, 4, 3, 75.0)],
    ),
    market.rank_roles: (
        "role_family string, active_advertisements bigint, activity_rank bigint",
        [(DATA, 3, 1), (AI, 1, 2), (VISION, 0, 3)],
    ),
    market.recency_positions: (
        f"{TIMELINE_SCHEMA}, recency_position bigint",
        [
            make_timeline_row(5, 1),
            make_timeline_row(2, 1),
            make_timeline_row(3, 2),
            make_timeline_row(1, 3),
        ],
    ),
    market.newest_per_role: (
        "role_family string, job_id bigint, title string, employer string, publication_date date, "
        "recency_position bigint",
        [
            (AI, 5, "Scientist", "Bolt", LATER, 1),
            (DATA, 2, "Engineer", "Acme", SUNDAY, 1),
        ],
    ),
    market.publication_gaps: (
        f"{TIMELINE_SCHEMA}, previous_publication_date date, days_since_previous int",
        [
            make_timeline_row(5, None, None),
            make_timeline_row(1, None, None),
            make_timeline_row(2, MONDAY, 6),
            make_timeline_row(3, SUNDAY, 0),
        ],
    ),
    market.cumulative_ads: (
        f"{TIMELINE_SCHEMA}, cumulative_advertisements bigint",
        [
            make_timeline_row(5, 1),
            make_timeline_row(1, 1),
            make_timeline_row(2, 2),
            make_timeline_row(3, 3),
        ],
    ),
    market.rank_employers: (
        "employer string, advertisement_count bigint, employer_rank bigint",
        [("Acme", 3, 1), ("Bolt", 2, 2), ("Cato", 2, 2)],
    ),
    market.city_share: (
        "city string, advertisement_count bigint, advertisement_percentage double",
        [("Nord", 3, 42.9), ("Sør", 2, 28.6), ("Unknown", 2, 28.6)],
    ),
    market.duplicate_ads: (
        "title string, employer string, duplicate_count bigint",
        [("Engineer", "Acme", 2)],
    ),
    market.employers_vs_average: (
        "employer string, advertisement_count bigint, average_advertisement_count double, "
        "activity_comparison string",
        [
            ("Acme", 3, 2.3, "Above average"),
            ("Bolt", 2, 2.3, "Below average"),
            ("Cato", 2, 2.3, "Below average"),
        ],
    ),
    market.weekly_volume: (
        "week_start date, active_advertisement_count bigint",
        [(MONDAY, 3), (date(2026, 3, 23), 1)],
    ),
}


def make_job_ads_df(spark, ads):
    return make_df(
        spark, JOB_ADS, [dict(zip(JOB_ADS.columns, ad, strict=True)) for ad in ads]
    )


@pytest.mark.parametrize("analysis", dict.fromkeys(REPORT_SECTIONS), ids=job_name)
def test_analysis_returns_expected_schema_and_ordered_rows(spark, analysis):
    expected_schema, expected_rows = EXPECTED[analysis]
    result_df = analysis(make_job_ads_df(spark, ADS))
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
    assert collect_tuples(result_df) == expected_rows


def test_masked_ads_are_counted_but_excluded_from_employer_and_date_analyses(spark):
    masked_ads = [
        (job_id, None, None, None, AI, "Unclear", [], None, True) for job_id in (8, 9)
    ]
    ads_df = make_job_ads_df(spark, ADS + masked_ads)
    assert collect_tuples(market.active_by_role(ads_df)) == [(AI, 3), (DATA, 3)]
    for analysis in (
        market.rank_employers,
        market.employers_vs_average,
        market.duplicate_ads,
        market.weekly_volume,
        market.cumulative_ads,
    ):
        assert collect_tuples(analysis(ads_df)) == EXPECTED[analysis][1]
