"""Employer, location and occupation dimensions built from staged advertisements."""

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.graphs import connected_components
from jobtide.operators.joins import salted_join
from jobtide.operators.spelling import EditTolerance, canonicalise_spellings
from jobtide.operators.staging import PLACE_LEVELS
from jobtide.sources.scratch import materialize, scratch_folder

_NUMBER_KEY = "'org:' || organisation_number"
_NAME_KEY = "'name:' || lower(employer_name)"
EMPLOYER_KEY = f"coalesce({_NUMBER_KEY}, {_NAME_KEY})"

# Cleaned text contains no newlines, so different locations cannot concatenate to the same string.
_LOCATION_ID = rf"sha2(concat_ws('\n', {', '.join(PLACE_LEVELS)}), 256)"


def most_recent(field: str) -> str:
    """Build a SQL aggregate for the most recently seen non-null ``field``, breaking ties by id."""
    recency = "struct(-unix_micros(last_seen_at), source_job_id)"
    return f"min_by({field}, {recency}) FILTER (WHERE {field} IS NOT NULL)"


def dim_employers(ads: DataFrame) -> DataFrame:
    """Build the employer dimension, keyed by organisation number or, if null, lower-cased name.

    Name and sector each take their most recently seen non-null value.
    """
    return (
        ads.groupBy(*aliased_columns(employer_key=EMPLOYER_KEY), "organisation_number")
        .agg(
            *aliased_columns(
                employer_name=most_recent("employer_name"),
                sector=most_recent("sector"),
                ad_count="count(*)",
                open_ad_count="count_if(active_status)",
            )
        )
        .where("employer_key IS NOT NULL")
    )


def dim_locations(ads: DataFrame) -> DataFrame:
    """Build the location dimension with ad counts. The id hashes only the location fields."""
    return (
        ads.selectExpr("active_status", "inline(locations)")
        .groupBy(*PLACE_LEVELS)
        .agg(
            *aliased_columns(
                ad_count="count(*)", open_ad_count="count_if(active_status)"
            )
        )
        .select(*aliased_columns(location_id=_LOCATION_ID), "*")
    )


def ad_locations(ads: DataFrame) -> DataFrame:
    """Build the bridge table to :func:`dim_locations`: one row per ad and distinct location."""
    locations = ads.selectExpr("source_job_id", "inline(locations)")
    return locations.select("source_job_id", *aliased_columns(location_id=_LOCATION_ID))


def ad_occupations(ads: DataFrame) -> DataFrame:
    """Return one row per ad and occupation category.

    The highest-scoring category is primary; list order decides if scores are tied or all null.
    """
    ranked = """array_sort(transform(
        categories, (entry, position) -> struct(entry.score IS NULL, -entry.score, position, entry)
    )).entry"""
    codes = (
        "transform(ranked, entry -> array(entry.category_type, entry.category_code))"
    )
    return (
        ads.select("source_job_id", *aliased_columns(ranked=ranked, codes=codes))
        .selectExpr("source_job_id", "codes", "posexplode(ranked) AS (rank, entry)")
        .where("array_position(codes, codes[rank]) = rank + 1")
        .selectExpr("source_job_id", "entry.*", "rank = 0 AS is_primary")
    )


def resolve_employers(ads: DataFrame) -> DataFrame:
    """Group ads that share an employer name or organisation number, directly or transitively.

    Each connected component is labelled with its smallest identifier. The graph is built from
    distinct identifiers, so an employer with many ads is still a single edge.
    """
    identifiers = materialize(
        ads.select(
            "source_job_id", *aliased_columns(name=_NAME_KEY, number=_NUMBER_KEY)
        )
    ).select("*", *aliased_columns(own_node="coalesce(name, number)"))
    with scratch_folder(ads.sparkSession, "employers") as scratch:
        components = connected_components(
            identifiers.select("name", "number").dropna(), scratch
        )
        nodes = materialize(
            identifiers.select(
                "own_node", *aliased_columns(node="explode(array(name, number))")
            )
            .where("node IS NOT NULL")
            .groupBy("node")
            .agg(*aliased_columns(ads="count_if(node = own_node)"))
            .join(components, "node", "left")
            .selectExpr("node", "ads", "coalesce(component, node) AS component")
        )
    groups = materialize(
        nodes.groupBy("component").agg(
            *aliased_columns(
                employer_group="min(node)",
                group_ad_count="sum(ads)",
                group_name_count="count_if(startswith(node, 'name:'))",
                group_number_count="count_if(startswith(node, 'org:'))",
            )
        )
    )
    members = salted_join(
        nodes.selectExpr("node AS own_node", "component"), groups, "component"
    )
    ad_nodes = identifiers.select("source_job_id", "own_node")
    return salted_join(ad_nodes, members, "own_node", "inner").drop(
        "own_node", "component"
    )


def canonicalise_employer_names(
    ads: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each lower-cased employer name's ad count, fuzzy matches and most common variant."""
    canonicalised = canonicalise_spellings(
        ads.select(*aliased_columns(name="lower(employer_name)")), tolerance
    )
    return canonicalised.withColumnsRenamed(
        {"name": "employer_name", "uses": "ad_count"}
    )
