"""Build the warehouse layers between feed and analyses: staging, dimensions, bridges, fact, marts."""

from collections.abc import Collection, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.expressions import literal, string_literals
from jobtide.operators import constraints, demand, dimensions, marts, staging
from jobtide.operators.labels import LABEL_RULES, with_rule_labels
from jobtide.operators.market import SCOPE_NOTE
from jobtide.operators.monitoring import QualityObserver
from jobtide.operators.skills import extract_skills
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, TableStore, Transaction
from jobtide.sources.tables import CURRENT_ADS, SKILL_CATALOG
from jobtide.sources.tally import ObservedMetrics

STAGED_TABLE = "stg_job_ads"
FACT_TABLE = "fact_job_ads"
SKILL_MONTHS = "skill_month_counts"
WAREHOUSE_CHECKS = "warehouse_checks"
OPEN_VACANCIES = "open_vacancies"
OPEN_VACANCIES_NOTE = "open_vacancies_note"

_EMPLOYER_FIELDS = ("employer_name", "organisation_number", "sector")
_PUBLISHED_COLUMNS = (
    "source_job_id",
    "title",
    "description",
    "employer",
    "cities",
    *LABEL_RULES,
    "skills",
    "publication_date",
    "expiry_date",
    "source_url",
    "redaction_count",
)

_UNIQUE_KEYS = {
    "dim_employers": ["employer_key"],
    "dim_locations": ["location_id"],
    "dim_skills": ["skill_id"],
    "ad_locations": ["source_job_id", "location_id"],
    "ad_skills": ["source_job_id", "skill_id"],
    FACT_TABLE: ["source_job_id"],
}
_REQUIRED_COLUMNS = {
    "dim_locations": staging.PLACE_LEVELS,
    "dim_skills": ["canonical_skill_name"],
    FACT_TABLE: [*LABEL_RULES, "skills", "location_count", "active_status"],
}
_ACCEPTED_VALUES = {
    "ad_skills": {"extraction_method": ["name", "alias"]},
    FACT_TABLE: {name: rules.labels for name, rules in LABEL_RULES.items()},
}
_PARENT_TABLES = {
    "ad_locations": [FACT_TABLE, "dim_locations"],
    "ad_skills": [FACT_TABLE, "dim_skills"],
    FACT_TABLE: ["dim_employers"],
}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild and validate every warehouse table from the current ads, and return the fact table.

    All tables are replaced atomically. With ``strict``, a failed check aborts the commit.
    """
    current_ads = CURRENT_ADS.read(spark, data_dir)
    with TableStore(spark, output_dir).transaction() as tables:
        write_warehouse(tables, current_ads, SKILL_CATALOG.read(spark, data_dir))
        if strict:
            constraints.require_passed(tables.read(WAREHOUSE_CHECKS))
    return tables.read(FACT_TABLE).drop("label_source")


def write_warehouse(
    tables: Transaction,
    current_ads: DataFrame,
    catalog: DataFrame,
    quality: QualityObserver | None = None,
) -> int:
    """Write the warehouse layer by layer, parsing payloads once, and return the open ad count.

    Not-null checks, accepted-value checks and optional ``quality`` metrics are observed during the
    writes, so the remaining checks only need to re-read key columns.
    """
    observers = {
        name: constraints.ViolationObserver(name, _build_row_rules(name))
        for name in _UNIQUE_KEYS
    }

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return tables.replace(name, observers[name].of(df) if name in observers else df)

    def write_layer(**layer: DataFrame) -> None:
        run_concurrently(
            tables.spark, *(partial(write_table, *item) for item in layer.items())
        )

    labelled_ads = build_labelled_ads(current_ads)
    staged_ads = tables.replace(
        STAGED_TABLE, quality.of(labelled_ads) if quality else labelled_ads
    )
    write_layer(
        ad_skills=extract_skills(staged_ads, catalog),
        ad_locations=dimensions.ad_locations(staged_ads),
        ad_occupations=dimensions.ad_occupations(staged_ads),
        dim_employers=dimensions.dim_employers(staged_ads),
        dim_locations=dimensions.dim_locations(staged_ads),
        dim_skills=catalog,
    )
    facts = marts.fact_job_ads(
        staged_ads, tables.read("dim_employers"), tables.read("ad_skills")
    )
    metrics = ObservedMetrics(open_ads="count_if(active_status)")
    facts = write_table(FACT_TABLE, metrics.of(facts))
    checks = (
        observers[name].report(tables.spark, violations)
        for name, _, violations in _find_key_violations(tables)
    )
    write_layer(
        warehouse_checks=reduce(DataFrame.union, checks),
        job_ads=marts.flatten_job_ads(facts),
        skill_month_counts=demand.skill_month_counts(facts),
        mart_skill_demand=demand.skill_demand_by_month(facts),
        mart_language_accessibility=demand.language_accessibility(facts),
        mart_role_location_summary=marts.role_location_summary(staged_ads),
    )
    return metrics["open_ads"]


def build_labelled_ads(current_ads: DataFrame) -> DataFrame:
    """Build the staging table of typed, labelled ads, including each ad's latest event ID."""
    extra_columns = ("locations", "categories", "latest_event_id", "source_status")
    return with_rule_labels(staging.stage_job_ads(current_ads, *extra_columns))


def check_warehouse(tables: Snapshot) -> DataFrame:
    """Count violations of unique, not-null, accepted-value and foreign key constraints."""
    checks = (
        constraints.count_violations(df, name, _build_row_rules(name), violations)
        for name, df, violations in _find_key_violations(tables)
    )
    return reduce(DataFrame.union, checks)


def _build_row_rules(name: str) -> dict[str, str]:
    rules = {
        "null_required": constraints.has_null(
            [*_UNIQUE_KEYS[name], *_REQUIRED_COLUMNS.get(name, [])]
        )
    }
    for column, values in _ACCEPTED_VALUES.get(name, {}).items():
        rules[f"unexpected_{column}"] = f"{column} NOT IN ({string_literals(values)})"
    return rules


def _find_key_violations(
    tables: Snapshot,
) -> Iterator[tuple[str, DataFrame, dict[str, DataFrame]]]:
    """Yield each validated table's name, DataFrame, and unique and foreign key violations."""
    table_dfs = {name: tables.read(name) for name in _UNIQUE_KEYS}
    for name, df in table_dfs.items():
        violations = {"duplicate_key": constraints.check_unique(df, _UNIQUE_KEYS[name])}
        for parent in _PARENT_TABLES.get(name, []):
            missing_refs = constraints.check_references(
                df, table_dfs[parent], *_UNIQUE_KEYS[parent]
            )
            violations[f"missing_from_{parent}"] = missing_refs
        yield name, df, violations


def publish_open_vacancies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export open ads for dashboards and search, with email addresses and phone numbers masked.

    Overwrites ``open_vacancies`` and records the scope of the export in ``open_vacancies_note``.
    Text is masked in the task that parses it, so no unmasked intermediate data is persisted.
    """
    text_fields = (
        "title",
        "description",
        "source_url",
        "employer_name",
        "organisation_number",
    )
    ads = read_ads(
        spark, data_dir, *text_fields, "locations", "publication_date", "expiry_date"
    )
    with (
        scratch_folder(spark, "export") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        export = marts.build_masked_open_ads(
            ads, SKILL_CATALOG.read(spark, data_dir), scratch
        )
        export = tables.replace(
            OPEN_VACANCIES, export.select(*_PUBLISHED_COLUMNS, "label_source")
        )
        export_metadata = export.selectExpr(
            "now() AS published_at",
            "count(*) AS ad_count",
            f"{literal(SCOPE_NOTE)} AS scope",
        )
        tables.replace(OPEN_VACANCIES_NOTE, export_metadata)
    return export.drop("label_source")


def stage_job_ads(
    spark: SparkSession, data_dir: str, job_ids: Collection[str] | None = None
) -> DataFrame:
    """Parse current payloads into typed, cleaned columns, filtering first by ``job_ids`` if given."""
    current_ads = CURRENT_ADS.read(spark, data_dir)
    if job_ids is not None:
        current_ads = current_ads.where(current_ads["source_job_id"].isin(*job_ids))
    return staging.stage_job_ads(current_ads)


def dim_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employer, handling spelling variants and missing organisation numbers."""
    return dimensions.dim_employers(read_ads(spark, data_dir, *_EMPLOYER_FIELDS))


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ad to an employer group, linking renamed or re-registered employers."""
    ads = read_ads(spark, data_dir, "employer_name", "organisation_number")
    return dimensions.resolve_employers(ads)


def find_employer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer name with its fuzzy matches and their most frequent spelling."""
    return dimensions.canonicalise_employer_names(
        read_ads(spark, data_dir, "employer_name")
    )


def dim_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the normalised location dimension and its ad bridge table, and return the dimension."""
    ads = read_ads(spark, data_dir, "locations")
    with (
        scratch_folder(spark, "locations") as scratch,
        TableStore(spark, output_dir).transaction() as tables,
    ):
        ads = materialize(
            ads.select("source_job_id", "active_status", "locations"), scratch
        )
        locations, _ = run_concurrently(
            spark,
            lambda: tables.replace("dim_locations", dimensions.dim_locations(ads)),
            lambda: tables.replace("ad_locations", dimensions.ad_locations(ads)),
        )
    return locations


def ad_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ad and work location."""
    return dimensions.ad_locations(read_ads(spark, data_dir, "locations"))


def ad_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's source occupation categories, with the primary category flagged."""
    return dimensions.ad_occupations(read_ads(spark, data_dir, "categories"))


def extract_ad_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the catalogue skills mentioned in each ad, with method, evidence and confidence."""
    ads = read_ads(spark, data_dir, "title", "description")
    return extract_skills(ads, SKILL_CATALOG.read(spark, data_dir))


def classify_ads_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ad's role family, experience level and working language using keyword rules."""
    labelled_ads = with_rule_labels(read_ads(spark, data_dir, "title", "description"))
    return labelled_ads.select("source_job_id", *LABEL_RULES, "label_source")


def role_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open vacancies by role family, county and city, with subtotals."""
    ads = read_ads(spark, data_dir, "title", "locations", only_open=True)
    labelled_ads = with_rule_labels(ads, {"role_family": LABEL_RULES["role_family"]})
    return marts.role_location_summary(labelled_ads)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of employers, locations, skills and ads with usable labels."""
    fields = (
        "title",
        "description",
        "employer_name",
        "organisation_number",
        "locations",
    )
    ads = materialize(with_rule_labels(read_ads(spark, data_dir, *fields)))
    return marts.coverage_report(
        ads, extract_skills(ads, SKILL_CATALOG.read(spark, data_dir))
    )


def build_enriched_ads(
    spark: SparkSession, data_dir: str, scratch: Folder
) -> DataFrame:
    """Return all current ads with text, labels, employer and cities, plus skills for open ads."""
    ads = read_ads(
        spark, data_dir, "title", "description", "locations", *_EMPLOYER_FIELDS
    )
    ads = materialize(with_rule_labels(ads), scratch)
    skills = extract_skills(
        ads.where("active_status"), SKILL_CATALOG.read(spark, data_dir)
    )
    return marts.enrich_ads(
        ads, materialize(dimensions.dim_employers(ads), scratch), skills
    )


def read_ads(
    spark: SparkSession, data_dir: str, *fields: str, only_open: bool = False
) -> DataFrame:
    """Read the current ads and extract the given payload fields as columns."""
    current_ads = CURRENT_ADS.read(spark, data_dir)
    return staging.with_ad_fields(
        current_ads.where(staging.IS_OPEN) if only_open else current_ads, *fields
    )
