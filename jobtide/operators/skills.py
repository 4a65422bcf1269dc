"""Extract catalogue skills from advertisement text.

Terms match literally and case-insensitively when not adjacent to a letter, digit, ``+`` or ``#``.
Ads are equi-joined to terms on one token of the term, so the work per ad does not grow with the
size of the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from jobtide.functions.expressions import aliased_columns
from jobtide.functions.text import (
    clean,
    fold_case,
    longest_token,
    mark_term_boundaries,
    distinct_tokens,
    unmark_term_boundaries,
)
from jobtide.operators.joins import join_on_anchor
from jobtide.operators.patterns import PatternSet
from jobtide.sources.files import Folder

# Cleaned text contains no newlines, so no match can span the two fields.
_TITLE_AND_DESCRIPTION = r"concat(coalesce(title, ''), '\n', coalesce(description, ''))"
BOUNDARY_MARKED_TEXT = fold_case(mark_term_boundaries(_TITLE_AND_DESCRIPTION))

# Canonical names score higher than aliases, and title matches higher than description matches.
_CONFIDENCE = "(IF(by_name, 9, 7) + IF(leftmost.in_title, 1, 0)) / 10"


def get_skill_terms(catalog: DataFrame) -> DataFrame:
    """Explode each skill's name and aliases into one row per cleaned, case-folded ``term``."""
    spellings = "array_prepend(coalesce(aliases, array()), canonical_skill_name)"
    return (
        catalog.selectExpr("*", f"posexplode({spellings}) AS (position, spelling)")
        .select(
            "skill_id",
            "canonical_skill_name",
            *aliased_columns(is_name="position = 0", term=fold_case(clean("spelling"))),
        )
        .where("term IS NOT NULL")
    )


def with_skill_names(ads: DataFrame, ad_skills: DataFrame) -> DataFrame:
    """Add ``skills``: the sorted distinct names from :func:`extract_skills`, or an empty array."""
    skill_names = ad_skills.groupBy("source_job_id").agg(
        *aliased_columns(skills="sort_array(collect_set(canonical_skill_name))")
    )
    # Force a sort-merge join: the names compress so well that Spark would broadcast a large table.
    joined = ads.join(skill_names.hint("merge"), "source_job_id", "left")
    return joined.withColumn("skills", expr("coalesce(skills, array())"))


def tag_skills(
    ads: DataFrame, catalog: DataFrame, scratch: Folder | None = None
) -> DataFrame:
    """Add the same ``skills`` as :func:`with_skill_names`, skipping evidence to avoid a shuffle."""
    pattern_columns = aliased_columns(
        pattern=mark_term_boundaries("term"), label="canonical_skill_name"
    )
    patterns = PatternSet(get_skill_terms(catalog).select(*pattern_columns), scratch)
    tagged = patterns.tag(ads, "source_job_id", BOUNDARY_MARKED_TEXT, "skills")
    return tagged.withColumn("skills", sort_array("skills"))


def extract_skills(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per ad and skill mentioned in its cleaned title or description.

    The evidence is the leftmost match, checking the title first. Ties go to the longest match.
    """
    terms = get_skill_terms(catalog).select(
        "skill_id",
        "canonical_skill_name",
        "is_name",
        *aliased_columns(
            marked_term=mark_term_boundaries("term"),
            anchor=longest_token("marked_term"),
        ),
    )
    ad_texts = ads.select(
        "source_job_id",
        *aliased_columns(
            marked=mark_term_boundaries(_TITLE_AND_DESCRIPTION),
            folded=fold_case("marked"),
            title_end=r"instr(marked, '\n')",
        ),
    )
    match_struct = """struct(
        start, -length(marked_term),
        substr(marked, start, length(marked_term)) AS spelling, start < title_end AS in_title
    )"""
    return (
        join_on_anchor(ad_texts, "source_job_id", distinct_tokens("folded"), terms)
        .where("contains(folded, marked_term)")
        .select(
            "*",
            *aliased_columns(start="instr(folded, marked_term)", found=match_struct),
        )
        .groupBy("source_job_id", "skill_id", "canonical_skill_name")
        .agg(*aliased_columns(by_name="bool_or(is_name)", leftmost="min(found)"))
        .select(
            "source_job_id",
            "skill_id",
            "canonical_skill_name",
            *aliased_columns(
                extraction_method="IF(by_name, 'name', 'alias')",
                evidence_field="IF(leftmost.in_title, 'title', 'description')",
                evidence_text=unmark_term_boundaries("leftmost.spelling"),
                confidence=_CONFIDENCE,
            ),
        )
    )
