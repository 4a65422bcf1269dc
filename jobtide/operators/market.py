"""Standard market analyses over the flat advertisement table, sorted for reporting.

Text comparisons are exact unless stated otherwise. Ties on publication date are broken by
ascending ``job_id``. Masked ads are excluded only from analyses that need their missing fields.

Functions ending in ``_from`` take another analysis's result, so a report can reuse aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr, row_number

from jobtide.functions.expressions import any_of, first_match, literal, aliased_columns
from jobtide.functions.numbers import percentage, rounded_ratio
from jobtide.operators.joins import with_global_aggregates
from jobtide.operators.running import OrderedGroups, lag_value, row_position

EARLY_CAREER_TERMS = ("junior", "graduate", "early-career")
COMPARED_FAMILIES = ("Data Engineering", "Applied AI")
CITY_OR_UNKNOWN = "coalesce(city, 'Unknown')"
SCOPE_NOTE = "These results describe the observed feed, not the whole job market."

_IS_ACTIVE_AND_DATED = "active_status AND publication_date IS NOT NULL"
_PREVIOUS_DATE = {"previous_publication_date": lag_value("publication_date")}
_RUNNING_COUNT = {"cumulative_advertisements": row_position()}
_GAP = "datediff(publication_date, previous_publication_date) AS days_since_previous"


def active_ads(ads: DataFrame) -> DataFrame:
    """Return active ads, newest first."""
    return _sort_newest_first(ads.where("active_status"))


def english_ads(ads: DataFrame, language: str = "English") -> DataFrame:
    """Return active ads whose working language contains ``language`` (case-sensitive)."""
    return active_ads(ads.where(f"contains(working_language, {literal(language)})"))


def early_career_ads(
    ads: DataFrame, terms: Sequence[str] = EARLY_CAREER_TERMS
) -> DataFrame:
    """Return ads, active or not, whose title contains any of ``terms`` (case-insensitive)."""
    conditions = (f"contains(lower(title), {literal(term.lower())})" for term in terms)
    return _sort_newest_first(ads.where(any_of(conditions)))


def active_by_role(ads: DataFrame) -> DataFrame:
    """Count active ads per role family, omitting families with none."""
    return _count_active_by(ads, "role_family", "role_family")


def active_by_role_from(statuses: DataFrame) -> DataFrame:
    """Compute :func:`active_by_role` from the result of :func:`status_by_role`."""
    return _sort_by_active_count(
        statuses.select("role_family", "active_advertisements")
    )


def count_by_city(ads: DataFrame) -> DataFrame:
    """Count total and active ads per city."""
    counts = aliased_columns(
        advertisement_count="count(*)", active_job_count="count_if(active_status)"
    )
    return ads.groupBy(*aliased_columns(city=CITY_OR_UNKNOWN)).agg(*counts)


def active_by_city_from(cities: DataFrame) -> DataFrame:
    """Compute :func:`active_by_city` from the result of :func:`count_by_city`."""
    return _sort_by_active_count(cities.select("city", "active_job_count"))


def active_by_city(ads: DataFrame) -> DataFrame:
    """Count active ads per city, grouping null cities under ``Unknown``."""
    return _count_active_by(ads, "city", CITY_OR_UNKNOWN)


def skill_frequency(ads: DataFrame) -> DataFrame:
    """Count occurrences of each skill in active ads, including duplicates and nulls."""
    return _count_active_by(ads, "skill", "explode(skills)")


def recurring_skills(ads: DataFrame, min_count: int = 2) -> DataFrame:
    """Return skills that occur at least ``min_count`` times in active ads."""
    return recurring_skills_from(skill_frequency(ads), min_count)


def recurring_skills_from(frequencies: DataFrame, min_count: int = 2) -> DataFrame:
    """Compute :func:`recurring_skills` from the result of :func:`skill_frequency`."""
    return _sort_by_active_count(frequencies, min_count)


def compare_roles(
    ads: DataFrame, families: Sequence[str] = COMPARED_FAMILIES
) -> DataFrame:
    """Count active ads, distinct employers and distinct known cities for each of ``families``."""
    return (
        ads.where("active_status")
        .where(col("role_family").isin(*families))
        .groupBy("role_family")
        .agg(
            *aliased_columns(
                advertisement_count="count(*)",
                distinct_employers="count(DISTINCT employer)",
                distinct_cities="count(DISTINCT city)",
            )
        )
        .orderBy("role_family")
    )


def status_by_role(ads: DataFrame) -> DataFrame:
    """Count total, active and inactive ads per role family."""
    return _count_by_status(ads).orderBy("role_family")


def active_share_by_role(ads: DataFrame) -> DataFrame:
    """Compute the percentage of each role family's ads that are active."""
    return active_share_by_role_from(_count_by_status(ads))


def active_share_by_role_from(statuses: DataFrame) -> DataFrame:
    """Compute :func:`active_share_by_role` from the result of :func:`status_by_role`."""
    share = percentage("active_advertisements", "total_advertisements")
    counts = statuses.drop("inactive_advertisements")
    return counts.select("*", *aliased_columns(active_percentage=share)).orderBy(
        "role_family"
    )


def rank_roles(ads: DataFrame) -> DataFrame:
    """Dense-rank role families by active ad count, including families with a count of zero."""
    return rank_roles_from(_count_by_status(ads))


def rank_roles_from(statuses: DataFrame) -> DataFrame:
    """Compute :func:`rank_roles` from the result of :func:`status_by_role`."""
    counts = statuses.select("role_family", "active_advertisements")
    ranked = _with_dense_rank(counts, "active_advertisements", "activity_rank")
    return ranked.orderBy("activity_rank", "role_family")


def recency_positions(ads: DataFrame) -> DataFrame:
    """Assign row numbers to active ads within each role family, newest first."""
    timeline = _select_active_dated_ads(ads).select(
        "*", *aliased_columns(age="-unix_date(publication_date)")
    )
    family_groups = OrderedGroups.of(timeline, ["role_family"], ["age", "job_id"])
    return family_groups.sorted_with_running(recency_position=row_position()).drop(
        "age"
    )


def newest_per_role(ads: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` newest active ads per role family."""
    # Spark applies the limit before the shuffle, so each task shuffles at most k ads per family.
    recency_window = Window.partitionBy("role_family").orderBy(
        desc("publication_date"), "job_id"
    )
    return (
        ads.where(_IS_ACTIVE_AND_DATED)
        .select("role_family", "job_id", "title", "employer", "publication_date")
        .withColumn("recency_position", row_number().over(recency_window))
        .where(col("recency_position") <= k)
        .withColumn("recency_position", expr("bigint(recency_position)"))
        .orderBy("role_family", "recency_position")
    )


def publication_gaps(ads: DataFrame) -> DataFrame:
    """Compute days since the previous active ad in each role family (null for the first ad)."""
    return (
        _group_timeline_by_family(ads)
        .sorted_with_running(**_PREVIOUS_DATE)
        .selectExpr("*", _GAP)
    )


def cumulative_ads(ads: DataFrame) -> DataFrame:
    """Compute a running count of active ads per role family, incremented per row, not per day."""
    return _group_timeline_by_family(ads).sorted_with_running(**_RUNNING_COUNT)


def gaps_and_running_counts(ads: DataFrame) -> DataFrame:
    """Compute the columns of :func:`publication_gaps` and :func:`cumulative_ads` with one sort."""
    timeline = _group_timeline_by_family(ads).sorted_with_running(
        **_PREVIOUS_DATE, **_RUNNING_COUNT
    )
    return timeline.selectExpr("*", _GAP)


def rank_employers(ads: DataFrame) -> DataFrame:
    """Dense-rank employers by total ad count."""
    ranked = _with_dense_rank(
        _count_by_employer(ads), "advertisement_count", "employer_rank"
    )
    return ranked.orderBy("employer_rank", "employer")


def city_share(ads: DataFrame) -> DataFrame:
    """Compute each city's percentage of all ads, grouping null cities under ``Unknown``."""
    return city_share_from(count_by_city(ads))


def city_share_from(cities: DataFrame) -> DataFrame:
    """Compute :func:`city_share` from the result of :func:`count_by_city`."""
    share = percentage("advertisement_count", "all_ads")
    return (
        with_global_aggregates(cities, cities, all_ads="sum(advertisement_count)")
        .select(
            "city",
            "advertisement_count",
            *aliased_columns(advertisement_percentage=share),
        )
        .orderBy(desc("advertisement_count"), "city")
    )


def duplicate_ads(
    ads: DataFrame, keys: Sequence[str] = ("title", "employer")
) -> DataFrame:
    """Return combinations of ``keys`` shared by multiple ads, most frequent first."""
    return (
        ads.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*aliased_columns(duplicate_count="count(*)"))
        .where("duplicate_count > 1")
        .orderBy(desc("duplicate_count"), *reversed(keys))
    )


def employers_vs_average(ads: DataFrame) -> DataFrame:
    """Compare each employer's ad count with the mean, which is rounded only for display."""
    return employers_vs_average_from(_count_by_employer(ads))


def employers_vs_average_from(counts: DataFrame) -> DataFrame:
    """Compute :func:`employers_vs_average` from the result of :func:`rank_employers`."""
    totals = "struct(sum(advertisement_count) AS ads, count(*) AS employers)"
    scaled_diff = (
        "CAST(advertisement_count AS DECIMAL(19)) * market.employers - market.ads"
    )
    comparison = {
        "Above average": f"{scaled_diff} > 0",
        "Below average": f"{scaled_diff} < 0",
    }
    return (
        with_global_aggregates(counts, counts, market=totals)
        .select(
            "employer",
            "advertisement_count",
            *aliased_columns(
                average_advertisement_count=rounded_ratio(
                    "market.ads", "market.employers"
                ),
                activity_comparison=first_match(comparison, otherwise="'Average'"),
            ),
        )
        .orderBy(desc("advertisement_count"), "employer")
    )


def weekly_volume(ads: DataFrame) -> DataFrame:
    """Count active ads per publication week (starting Monday), omitting empty weeks."""
    return (
        ads.where(_IS_ACTIVE_AND_DATED)
        .groupBy(*aliased_columns(week_start="trunc(publication_date, 'week')"))
        .agg(*aliased_columns(active_advertisement_count="count(*)"))
        .orderBy("week_start")
    )


def _sort_newest_first(ads: DataFrame) -> DataFrame:
    # Including job_id in the sort key spreads a skewed date across partitions.
    return ads.orderBy(desc("publication_date"), "job_id")


def _count_active_by(ads: DataFrame, key_col: str, key_expr: str) -> DataFrame:
    values = ads.where("active_status").selectExpr(f"{key_expr} AS {key_col}")
    return _sort_by_active_count(values.groupBy(key_col).count())


def _sort_by_active_count(counts: DataFrame, min_count: int = 1) -> DataFrame:
    key_col = counts.columns[0]
    filtered = counts.toDF(key_col, "active_job_count").where(
        col("active_job_count") >= min_count
    )
    return filtered.orderBy(desc("active_job_count"), asc_nulls_last(key_col))


def _count_by_status(ads: DataFrame) -> DataFrame:
    return ads.groupBy("role_family").agg(
        *aliased_columns(
            total_advertisements="count(*)",
            active_advertisements="count_if(active_status)",
            inactive_advertisements="count_if(NOT active_status)",
        )
    )


def _count_by_employer(ads: DataFrame) -> DataFrame:
    ads_with_employer = ads.where("employer IS NOT NULL")
    return ads_with_employer.groupBy("employer").agg(
        *aliased_columns(advertisement_count="count(*)")
    )


def _with_dense_rank(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Dense-rank by ``count_col`` descending, sorting only the distinct counts in one partition.

    Counts that sum to n have at most sqrt(2n) + 1 distinct values, which bounds the array size.
    """
    ranks = (
        counts.selectExpr(f"sort_array(collect_set({count_col}), false) AS descending")
        .selectExpr(f"posexplode(descending) AS (position, {count_col})")
        .selectExpr(count_col, f"position + 1L AS {rank_col}")
    )
    return counts.join(broadcast(ranks), count_col).select(*counts.columns, rank_col)


def _select_active_dated_ads(ads: DataFrame) -> DataFrame:
    dated_ads = ads.where(_IS_ACTIVE_AND_DATED)
    return dated_ads.select("job_id", "role_family", "title", "publication_date")


def _group_timeline_by_family(ads: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        _select_active_dated_ads(ads), ["role_family"], ["publication_date", "job_id"]
    )
