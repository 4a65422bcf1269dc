"""Match saved searches against advertisements.

A cross join of searches and ads would not scale. Instead, each search is converted to a list of
required conditions, such as ``keyword:java``, and one pass over the ads lists the conditions each
ad satisfies. Ads are counted per condition, and each search is equi-joined to the ads on its most
selective condition. The cost of a search is therefore bounded by the number of ads matching that
condition, and no text is shuffled or read twice.
"""

from pyspark.sql import DataFrame

from jobtide.functions.expressions import any_of, string_literals, aliased_columns
from jobtide.functions.text import fold_case, mark_separators, mark_term_boundaries
from jobtide.operators.joins import SizedTable, join_on_anchor
from jobtide.operators.labels import LABEL_RULES, with_rule_labels
from jobtide.operators.patterns import PatternSet
from jobtide.operators.skills import BOUNDARY_MARKED_TEXT, get_skill_terms
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

# Ad columns required for matching.
SEARCHED_FIELDS = ("title", "description", "employer_name", "locations")

# Predicates comparing the ``wanted`` struct with the columns added by ``with_search_columns``.
_FILTER_PREDICATES = {
    "source_job_id": "wanted.source_job_id = source_job_id",
    "employer": "wanted.employer = _employer",
    "role_family": "wanted.role_family = _role_family",
    "experience_level": "wanted.experience_level = _level",
    "working_language": "contains(_language, wanted.working_language)",
    "municipality": "array_contains(_municipalities, wanted.municipality)",
    "keyword": "contains(_title, wanted.keyword) OR contains(_description, wanted.keyword)",
}
FILTERS = (*_FILTER_PREDICATES, "skill")

# Match-all condition, used only by searches without filters.
_ANY_AD = "'any ad'"


def has_filter(questions: DataFrame) -> str:
    """Build a predicate that is true for rows of ``questions`` with at least one filter set."""
    return any_of(
        f"{name} IS NOT NULL" for name in FILTERS if name in questions.columns
    )


def build_filter_struct(questions: DataFrame) -> str:
    """Build a struct expression of a question's filters, case-normalized for comparison."""
    filter_columns = {
        name: name if name in questions.columns else "string(NULL)" for name in FILTERS
    }
    values = {name: fold_case(column) for name, column in filter_columns.items()}
    values |= {"source_job_id": "source_job_id", "municipality": "upper(municipality)"}
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())})"
    )


def with_search_columns(labelled_ads: DataFrame) -> DataFrame:
    """Add the normalized columns used by :func:`passes` to ads that already have rule labels."""
    return labelled_ads.select(
        "*",
        *aliased_columns(
            _title=fold_case("title"),
            _description=fold_case("description"),
            _employer=fold_case("employer_name"),
            _role_family="lower(role_family)",
            _level="lower(experience_level)",
            _language="lower(working_language)",
            _municipalities="array_distinct(locations.municipality)",
        ),
    )


def passes(skill_predicate: str) -> str:
    """Build a predicate that is true if an ad satisfies every filter in the ``wanted`` struct.

    Requires the columns from :func:`with_search_columns`. ``skill_predicate`` checks the skill.
    """
    predicates = {**_FILTER_PREDICATES, "skill": skill_predicate}
    return " AND ".join(
        f"(wanted.{name} IS NULL OR {predicate})"
        for name, predicate in predicates.items()
    )


class SavedSearches:
    """Questions that are prepared once and matched against any number of batches.

    A question without filters matches every ad if ``keep_unfiltered`` is set, and none otherwise.
    """

    def __init__(
        self,
        questions: DataFrame,
        catalog: DataFrame,
        keep_unfiltered: bool = False,
        scratch: Folder | None = None,
    ):
        searches = (
            questions if keep_unfiltered else questions.where(has_filter(questions))
        )
        searches = searches.select(
            "question_id", *aliased_columns(wanted=build_filter_struct(searches))
        )
        conditions = _needs(searches).selectExpr("*", "explode(needs) AS anchor")
        self._needs, self._patterns = run_concurrently(
            questions.sparkSession,
            lambda: SizedTable(conditions, scratch),
            lambda: PatternSet(_patterns(searches, catalog), scratch),
        )

    def matches(
        self, ads: DataFrame, *columns: str, scratch: Folder | None = None
    ) -> DataFrame:
        """Return ``question_id`` and the ad's ``columns`` for each matching search-ad pair.

        ``ads`` must contain ``SEARCHED_FIELDS`` and be unique on the first of ``columns``. The
        columns default to ``source_job_id`` and are materialized in ``scratch``.
        """
        columns = columns or ("source_job_id",)
        residual_predicate = (
            "size(others) = 0 OR forall(others, need -> array_contains(met, need))"
        )
        return (
            self.candidates(ads, columns, scratch)
            .where(residual_predicate)
            .select("question_id", *columns)
        )

    def candidates(
        self, ads: DataFrame, columns: tuple[str, ...], scratch: Folder | None = None
    ) -> DataFrame:
        """Join each search to ads on its most selective condition, leaving ``others`` unchecked."""
        met_conditions = f"""array_compact(array(
            {_ANY_AD}, 'source_job_id:' || source_job_id, 'employer:' || _employer,
            'role_family:' || _role_family, 'experience_level:' || _level,
            'working_language:' || _language, nvl2(nvl(title, description), 'keyword:', NULL)
        )) || transform(_municipalities, name -> 'municipality:' || name) || _named"""
        tagged = self._patterns.tag(ads, columns[0], BOUNDARY_MARKED_TEXT, "_named")
        ad_conditions = with_search_columns(with_rule_labels(tagged)).select(
            *columns, *aliased_columns(met=met_conditions)
        )
        ad_conditions = materialize(ad_conditions, scratch)
        relevant_anchors = self._needs.prefilter(
            ad_conditions.selectExpr("explode(met) AS anchor"), "anchor"
        )
        ad_counts = SizedTable(
            relevant_anchors.groupBy("anchor").agg(*aliased_columns(ads="count(*)")),
            scratch,
        )
        anchored_searches = (
            ad_counts.lookup(self._needs.rows, "anchor", "left")
            .groupBy("question_id", "needs")
            .agg(*aliased_columns(anchor="min_by(anchor, (nvl(ads, 0), anchor))"))
            .selectExpr(
                "question_id", "anchor", "array_remove(needs, anchor) AS others"
            )
        )
        return join_on_anchor(
            ad_conditions, columns[0], "met", anchored_searches, self._needs.fits()
        )


def _needs(searches: DataFrame) -> DataFrame:
    """Return each search's conditions. A language filter produces one row per matching label."""
    labels = string_literals(
        label.lower() for label in LABEL_RULES["working_language"].labels
    )
    matching_labels = (
        f"filter(array({labels}), label -> contains(label, wanted.working_language))"
    )
    values = {name: f"wanted.{name}" for name in FILTERS} | {
        "working_language": "label"
    }
    conditions = "array_compact(array({}))".format(
        ", ".join(f"'{k}:' || {v}" for k, v in values.items())
    )
    return searches.selectExpr(
        "*",
        f"explode(nvl2(wanted.working_language, {matching_labels}, array(NULL))) AS label",
    ).select(
        "question_id",
        *aliased_columns(
            needs=f"IF(size({conditions}) > 0, {conditions}, array({_ANY_AD}))"
        ),
    )


def _patterns(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return skill and keyword patterns for boundary-marked ad text, labelled by condition."""
    terms = get_skill_terms(catalog).select(
        "term", *aliased_columns(skill=fold_case("canonical_skill_name"))
    )
    skill_patterns = terms.join(
        searches.select("wanted.skill").distinct(), "skill"
    ).select(
        *aliased_columns(
            pattern=mark_term_boundaries("term"), label="'skill:' || skill"
        )
    )
    # Cleaned fields contain no newlines, so a keyword with one could only match the separator
    # between title and description.
    keywords = searches.select("wanted.keyword").where(r"NOT contains(keyword, '\n')")
    return skill_patterns.union(
        keywords.select(
            *aliased_columns(
                pattern=mark_separators("keyword"), label="'keyword:' || keyword"
            )
        )
    )
