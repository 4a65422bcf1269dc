"""The advertisement fact table and the summaries that depend on locations or skills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from jobtide.functions.expressions import literal, aliased_columns
from jobtide.functions.numbers import percentage
from jobtide.functions.text import redact_contacts
from jobtide.operators.dimensions import EMPLOYER_KEY, most_recent
from jobtide.operators.joins import SizedTable, lookup, with_global_aggregates
from jobtide.operators.labels import LABEL_RULES, with_rule_labels
from jobtide.operators.skills import tag_skills, with_skill_names
from jobtide.operators.staging import UNKNOWN_PLACE
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

_KNOWN_CITIES = f"array_remove(locations.city, '{UNKNOWN_PLACE}')"
_FIRST_KNOWN_CITY = f"get({_KNOWN_CITIES}, 0)"
CITIES = f"sort_array(array_distinct({_KNOWN_CITIES}))"

JOB_ID_BLOCK = "shiftleft(xxhash64(source_job_id), 20)"

# Queryable attributes of an enriched ad, each mapped to an array expression of its values.
FACTS = {
    "city": "cities",
    "employer": "array_compact(array(employer))",
    **{name: f"array({name})" for name in LABEL_RULES},
    "skills": "skills",
}


def fact_values(name: str) -> str:
    """Build SQL returning the values of the fact named in column ``name``, or null if unknown."""
    cases = " ".join(f"WHEN '{fact}' THEN {values}" for fact, values in FACTS.items())
    return f"CASE {name} {cases} END"


def enrich_ads(
    labelled: DataFrame, employers: DataFrame, ad_skills: DataFrame
) -> DataFrame:
    """Add ``employer``, sorted known ``cities`` and ``skills`` to staged, labelled ads.

    Employers are broadcast if small enough; otherwise skewed keys are salted. Both sides of the
    join are read twice.
    """
    keyed_ads = labelled.select(
        "*", *aliased_columns(employer_key=EMPLOYER_KEY, cities=CITIES)
    )
    employer_names = employers.selectExpr("employer_key", "employer_name AS employer")
    return with_skill_names(
        lookup(keyed_ads, employer_names, "employer_key", "left"), ad_skills
    )


def redact(ads: DataFrame, *columns: str) -> DataFrame:
    """Redact contact data in ``columns`` and add the total as ``redaction_count``."""
    text_exprs, count_exprs = zip(*map(redact_contacts, columns), strict=True)
    column_exprs = dict(
        zip(columns, text_exprs), redaction_count=" + ".join(count_exprs)
    )
    return ads.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def build_masked_open_ads(
    ads: DataFrame, catalog: DataFrame, scratch: Folder
) -> DataFrame:
    """Build enriched open ads from all staged ads, redacting contact data in text and employer.

    Labelling, skill extraction and redaction run in one pass, so the data materialized for the
    employer name join holds no contact data. Employer keys may contain a name, so they are hashed.
    """
    text_cols = ("title", "description", "source_url")
    ads = ads.withColumns(
        {column: when(col("active_status"), col(column)) for column in text_cols}
    )
    redacted_name, name_redactions = redact_contacts("employer_name")
    masked_ads = materialize(
        redact(tag_skills(with_rule_labels(ads), catalog, scratch), *text_cols)
        .select(
            "*",
            *aliased_columns(
                cities=CITIES,
                employer_digest=f"sha2({EMPLOYER_KEY}, 256)",
                own=f"nvl2(employer_name, ({redacted_name} AS name, {name_redactions} AS redactions), NULL)",
            ),
        )
        .drop("employer_name", "organisation_number", "locations"),
        scratch,
    )
    employer_names = masked_ads.groupBy("employer_digest").agg(
        *aliased_columns(latest=most_recent("own"))
    )
    ads_with_employer = SizedTable(employer_names, scratch).lookup(
        masked_ads.where("active_status"), "employer_digest", "left"
    )
    total_redactions = F.expr("redaction_count + coalesce(latest.redactions, 0)")
    return ads_with_employer.withColumns(
        {"employer": col("latest.name"), "redaction_count": total_redactions}
    )


def fact_job_ads(
    labelled: DataFrame, employers: DataFrame, ad_skills: DataFrame
) -> DataFrame:
    """Build one fact row per staged, labelled ad, with its employer, first known city and skills."""
    return enrich_ads(labelled, employers, ad_skills).selectExpr(
        "source_job_id",
        "title",
        "employer_key",
        "employer",
        f"{_FIRST_KNOWN_CITY} AS city",
        "size(locations) AS location_count",
        *LABEL_RULES,
        "skills",
        "publication_date",
        "expiry_date",
        "active_status",
        "label_source",
    )


def flatten_job_ads(fact: DataFrame) -> DataFrame:
    """Project the fact table to the input schema of the market analyses, plus ``source_job_id``.

    Masked ads keep their nulls. ``job_id`` is a 44-bit hash of the source id, followed by a row
    number that resolves hash collisions.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {JOB_ID_BLOCK} ORDER BY source_job_id)"
    )
    return fact.selectExpr(
        f"{JOB_ID_BLOCK} + {row_number} AS job_id",
        "title",
        "employer",
        "city",
        "role_family",
        "working_language",
        "skills",
        "publication_date",
        "active_status",
        "source_job_id",
    )


def role_location_summary(ads: DataFrame) -> DataFrame:
    """Count open ads by role family, county and city, with subtotals that count each ad once.

    Each ad is exploded into its distinct rollup groups, so a sum replaces a distinct count.
    """

    def build_group_key(grain: str, *values: str) -> str:
        family, county, city = (*values, *["'(all)'"] * (3 - len(values)))
        return f"('{grain}' AS grain, {family} AS role_family, {county} AS county, {city} AS city)"

    unknown = literal(UNKNOWN_PLACE)
    locations = f"""IF(size(locations) > 0,
        transform(locations, p -> (p.county AS county, p.city AS city)),
        array(({unknown} AS county, {unknown} AS city))
    )"""
    group_keys = f"""array_distinct(concat(
        transform(places, p -> {build_group_key("city", "role_family", "p.county", "p.city")}),
        transform(places, p -> {build_group_key("county", "role_family", "p.county")}),
        array({build_group_key("family", "role_family")}, {build_group_key("total")})
    ))"""
    zero_total = ads.sparkSession.sql(
        f"SELECT inline(array({build_group_key('total')})), 0 AS ads"
    )
    return (
        ads.where("active_status")
        .select("role_family", *aliased_columns(places=locations))
        .selectExpr(f"inline({group_keys})", "1 AS ads")
        .union(zero_total)
        .groupBy("grain", "role_family", "county", "city")
        .agg(*aliased_columns(ad_count="sum(ads)"))
    )


def coverage_report(labelled: DataFrame, ad_skills: DataFrame) -> DataFrame:
    """Return one row of ad, employer, location and skill counts and field coverage percentages."""

    def percentage_where(condition: str) -> str:
        return percentage(f"count_if({condition})", "count(*)")

    def label_coverage(name: str) -> str:
        return percentage_where(f"{name} != {literal(LABEL_RULES[name].fallback)}")

    coverage_exprs = {
        "location_percentage": percentage_where(f"{_FIRST_KNOWN_CITY} IS NOT NULL"),
        "role_percentage": label_coverage("role_family"),
        "language_percentage": label_coverage("working_language"),
        "level_percentage": label_coverage("experience_level"),
    }
    report = labelled.agg(
        *aliased_columns(
            ad_count="count(*)",
            employer_count=f"count(DISTINCT {EMPLOYER_KEY})",
            **coverage_exprs,
        )
    )
    locations = labelled.selectExpr("inline(locations)").distinct()
    report = with_global_aggregates(report, locations, location_count="count(*)")
    report = with_global_aggregates(
        report, ad_skills, skill_count="count(DISTINCT skill_id)"
    )
    return report.select(
        "ad_count", "employer_count", "location_count", "skill_count", *coverage_exprs
    )
