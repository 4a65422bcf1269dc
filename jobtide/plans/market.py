"""Standard market analyses, available individually or as a full report."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.expressions import literal, string_array
from jobtide.operators import market
from jobtide.operators.constraints import require_passed, verify_table
from jobtide.operators.market import SCOPE_NOTE
from jobtide.plans.warehouse import FACT_TABLE
from jobtide.session import run_concurrently
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, TableStore, Transaction
from jobtide.sources.tables import JOB_ADS

# The warehouse retains masked ads, whose title, employer and date may be null.
_WAREHOUSE_ADS = replace(
    JOB_ADS,
    required=("job_id", "role_family", "working_language", "skills", "active_status"),
)

# Report sections in output order. Sections 10 and 11 produce the same table.
REPORT_SECTIONS = (
    market.active_ads,
    market.active_by_role,
    market.english_ads,
    market.active_by_city,
    market.early_career_ads,
    market.skill_frequency,
    market.recurring_skills,
    market.compare_roles,
    market.status_by_role,
    market.active_share_by_role,
    market.active_share_by_role,
    market.rank_roles,
    market.recency_positions,
    market.newest_per_role,
    market.publication_gaps,
    market.cumulative_ads,
    market.rank_employers,
    market.city_share,
    market.duplicate_ads,
    market.employers_vs_average,
    market.weekly_volume,
)

# Sections derived from an upstream section's output table instead of from the ads.
_DERIVED_SECTIONS = {
    market.status_by_role: {
        market.active_by_role: market.active_by_role_from,
        market.active_share_by_role: market.active_share_by_role_from,
        market.rank_roles: market.rank_roles_from,
    },
    market.rank_employers: {
        market.employers_vs_average: market.employers_vs_average_from
    },
    market.skill_frequency: {market.recurring_skills: market.recurring_skills_from},
}


def market_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the flat ads table, write all 21 analyses, and return their names and row counts.

    Validation fails on a duplicate ``job_id`` or a null in any column except ``city``. Nulls from
    masked ads are allowed in a warehouse. Each section is a table whose part files preserve the
    analysis's sort order when read in filename order. Shared intermediates are computed once.
    """
    ads = JOB_ADS.read(spark, data_dir)
    is_warehouse = FACT_TABLE in Snapshot(spark, data_dir).table_names
    require_passed(verify_table(ads, _WAREHOUSE_ADS if is_warehouse else JOB_ADS))
    with TableStore(spark, output_dir).transaction() as tables:
        contents = tables.replace("contents", _ReportWriter(tables, ads).write())
    return contents.drop("scope").orderBy("analysis_no")


class _ReportWriter:
    """Writes report sections concurrently, running derived sections after their dependencies."""

    def __init__(self, tables: Transaction, ads: DataFrame):
        self._tables, self._ads = tables, ads
        self._written: list[DataFrame] = []

    def write(self) -> DataFrame:
        """Write all sections and return the table of contents."""
        dependent_sections = {
            *(market.publication_gaps, market.cumulative_ads),
            *(market.active_by_city, market.city_share),
            *(section for derived in _DERIVED_SECTIONS.values() for section in derived),
        }
        sections = dict.fromkeys([*_DERIVED_SECTIONS, *REPORT_SECTIONS])
        independent_tasks = (
            partial(self._write, section, section, self._ads)
            for section in sections
            if section not in dependent_sections
        )
        run_concurrently(
            self._tables.spark,
            self._write_timelines,
            self._write_cities,
            *independent_tasks,
        )

        names_expr = string_array(section.__name__ for section in REPORT_SECTIONS)
        count_exprs = ", ".join(
            f"count_if(section = {i})" for i in range(len(REPORT_SECTIONS))
        )
        return (
            reduce(DataFrame.union, self._written)
            .selectExpr(f"array({count_exprs}) AS counts")
            .selectExpr("posexplode(counts) AS (section, row_count)")
            .selectExpr(
                "section + 1 AS analysis_no",
                f"{names_expr}[section] AS analysis_name",
                "row_count",
                f"{literal(SCOPE_NOTE)} AS scope",
            )
        )

    def _write(
        self, analysis: Callable, transform: Callable, source: DataFrame
    ) -> None:
        for index in (
            i for i, section in enumerate(REPORT_SECTIONS) if section is analysis
        ):
            section_df = self._tables.replace(
                f"{index + 1:02d}_{analysis.__name__}", transform(source)
            )
            self._written.append(section_df.selectExpr(f"{index} AS section"))
        derived = _DERIVED_SECTIONS.get(analysis, {}).items()
        run_concurrently(
            self._tables.spark,
            *(partial(self._write, *entry, section_df) for entry in derived),
        )

    def _write_cities(self) -> None:
        with scratch_folder(self._tables.spark, "report") as scratch:
            city_counts = materialize(market.count_by_city(self._ads), scratch)
            self._write(market.active_by_city, market.active_by_city_from, city_counts)
            self._write(market.city_share, market.city_share_from, city_counts)

    def _write_timelines(self) -> None:
        columns_to_drop = {
            market.publication_gaps: ["cumulative_advertisements"],
            market.cumulative_ads: ["previous_publication_date", "days_since_previous"],
        }
        # Caching preserves the order of the sorted partitions; reading files back does not.
        timeline = market.gaps_and_running_counts(self._ads).persist()
        try:
            for analysis, columns in columns_to_drop.items():
                self._write(analysis, methodcaller("drop", *columns), timeline)
        finally:
            timeline.unpersist()


def load_job_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat ads table with its declared nine-column schema."""
    return JOB_ADS.read(spark, data_dir)


def active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active ads, newest first."""
    return market.active_ads(JOB_ADS.read(spark, data_dir))


def active_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active ads per role family."""
    return market.active_by_role(JOB_ADS.read(spark, data_dir))


def english_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active ads that accept English as a working language."""
    return market.english_ads(JOB_ADS.read(spark, data_dir))


def active_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active ads per city, including ads with no city."""
    return market.active_by_city(JOB_ADS.read(spark, data_dir))


def early_career_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads whose title suggests a junior, graduate or early-career role."""
    return market.early_career_ads(JOB_ADS.read(spark, data_dir))


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often active ads request each skill."""
    return market.skill_frequency(JOB_ADS.read(spark, data_dir))


def recurring_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skills that active ads request at least twice."""
    return market.recurring_skills(JOB_ADS.read(spark, data_dir))


def compare_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data Engineering against Applied AI, by active ads, employers and cities."""
    return market.compare_roles(JOB_ADS.read(spark, data_dir))


def status_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and inactive ads per role family."""
    return market.status_by_role(JOB_ADS.read(spark, data_dir))


def active_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each role family's ads that are active."""
    return market.active_share_by_role(JOB_ADS.read(spark, data_dir))


def rank_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank role families by active ad count."""
    return market.rank_roles(JOB_ADS.read(spark, data_dir))


def recency_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the active ads within each role family, newest first."""
    return market.recency_positions(JOB_ADS.read(spark, data_dir))


def newest_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active ad for each role family."""
    return market.newest_per_role(JOB_ADS.read(spark, data_dir))


def publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between consecutive active ads within each role family."""
    return market.publication_gaps(JOB_ADS.read(spark, data_dir))


def cumulative_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of active ads per role family."""
    return market.cumulative_ads(JOB_ADS.read(spark, data_dir))


def rank_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employers by number of published ads."""
    return market.rank_employers(JOB_ADS.read(spark, data_dir))


def city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of all ads."""
    return market.city_share(JOB_ADS.read(spark, data_dir))


def duplicate_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicates: titles published more than once by the same employer."""
    return market.duplicate_ads(JOB_ADS.read(spark, data_dir))


def employers_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employer's ad count as above, at or below the average."""
    return market.employers_vs_average(JOB_ADS.read(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active ads per publication week."""
    return market.weekly_volume(JOB_ADS.read(spark, data_dir))
