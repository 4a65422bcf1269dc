"""Demand metrics and trends for skills, roles and languages, from the flat advertisement table.

Skills are deduplicated within each ad, and null skills are ignored.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtide.functions.expressions import first_match, literal, aliased_columns
from jobtide.functions.numbers import percentage, ratio
from jobtide.operators.joins import lookup, with_global_aggregates
from jobtide.operators.labels import LABEL_RULES, with_rule_labels
from jobtide.operators.market import CITY_OR_UNKNOWN
from jobtide.sources.scratch import materialize, scratch_folder

MAIN_FAMILIES = ("Data Engineering", "Applied AI", "Analytics", "Computer Vision")

_DISTINCT_SKILLS = "array_except(skills, array(string(NULL)))"
_MONTH = "trunc(publication_date, 'month')"

# Append a null sentinel skill to every ad, so totals are computed without a second scan.
_SKILL_OR_TOTAL = f"explode(array_append({_DISTINCT_SKILLS}, string(NULL)))"

# 2^14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def skill_demand_by_month(ads: DataFrame) -> DataFrame:
    """Return ad counts per skill and month, with monthly share and month-over-month change."""
    return compute_skill_trends(
        skill_month_counts(ads), ads.select(*aliased_columns(month_start=_MONTH))
    )


def skill_month_counts(ads: DataFrame) -> DataFrame:
    """Count ads per skill and publication month. Rows with a null skill hold the monthly totals."""
    return (
        ads.where("publication_date IS NOT NULL")
        .select(*aliased_columns(skill=_SKILL_OR_TOTAL, month_start=_MONTH))
        .groupBy("skill", "month_start")
        .agg(*aliased_columns(ad_count="count(*)"))
    )


def compute_skill_trends(
    counts: DataFrame, months: DataFrame | None = None
) -> DataFrame:
    """Compute monthly share and month-over-month change from :func:`skill_month_counts`.

    ``months`` is an optional, cheaper source of the months in ``counts``.
    """
    skill_window = "OVER (PARTITION BY skill ORDER BY month_start)"
    is_consecutive_month = (
        f"lag(month_start) {skill_window} = add_months(month_start, -1)"
    )
    change = f"ad_count - IF({is_consecutive_month}, lag(ad_count) {skill_window}, 0)"
    shares = counts.select(
        "*", *aliased_columns(month_ads="max(ad_count) OVER (PARTITION BY month_start)")
    )
    shares = shares.where("skill IS NOT NULL")
    months = counts if months is None else months
    return with_global_aggregates(
        shares, months, first_month="min(month_start)"
    ).select(
        "skill",
        "month_start",
        "ad_count",
        *aliased_columns(
            share_percentage=percentage("ad_count", "month_ads"),
            count_change=f"IF(month_start > first_month, {change}, NULL)",
        ),
    )


def skill_pairs(ads: DataFrame) -> DataFrame:
    """Return the co-occurrence count and lift of each skill pair in active ads.

    Pairs are generated within each ad's skill list. Identical lists are grouped first, so each
    distinct list is exploded once, and pairs are aggregated as they are generated.
    """
    active_ads = ads.where("active_status")
    singletons = _build_singleton_skill_sets(_count_skill_lists(active_ads))
    skill_counts = singletons.groupBy(*aliased_columns(skill="skill_set[0]")).agg(
        *aliased_columns(ads="sum(ads)")
    )
    pairs = (
        _extend_skill_sets(singletons)
        .selectExpr("skill_set[0] AS skill_a", "skill_set[1] AS skill_b", "ads")
        .groupBy("skill_a", "skill_b")
        .agg(*aliased_columns(pair_count="sum(ads)"))
        .join(skill_counts.toDF("skill_a", "ads_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "ads_b"), "skill_b")
    )
    lift = "double(pair_count) * all_ads / (double(ads_a) * ads_b)"
    return with_global_aggregates(pairs, active_ads, all_ads="count(*)").select(
        "skill_a", "skill_b", "pair_count", *aliased_columns(lift=lift)
    )


def frequent_skill_sets(
    ads: DataFrame, min_support: float = 0.005, min_ads: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more skills in active ads.

    Itemsets are counted level by level, Apriori-style, and only frequent ones are extended. Tasks
    hold only counts, whereas FP-growth would collect all lists with a popular skill into one tree
    in a single task.
    """
    with scratch_folder(ads.sparkSession, "sets") as scratch:
        skill_lists = materialize(
            _count_skill_lists(ads.where("active_status")), scratch
        )
        total_ads = skill_lists.selectExpr("coalesce(sum(ads), 0)").first()[0]
        threshold = max(min_ads, math.ceil(Fraction(str(min_support)) * total_ads))
        candidates, frequent_by_size = _build_singleton_skill_sets(skill_lists), []
        while True:
            counts = candidates.groupBy("skill_set").agg(
                *aliased_columns(ad_count="sum(ads)")
            )
            frequent_by_size.append(
                materialize(counts.where(f"ad_count >= {threshold}"))
            )
            if frequent_by_size[-1].isEmpty():
                break
            frequent = lookup(
                candidates, frequent_by_size[-1], "skill_set", "left_semi"
            )
            candidates = _extend_skill_sets(
                materialize(frequent.where("size(later) > 0"), scratch)
            )
    return (
        reduce(DataFrame.union, frequent_by_size)
        .selectExpr("skill_set", "size(skill_set) AS set_size", "ad_count")
        .where("set_size > 1")
        .select("*", *aliased_columns(support=ratio("ad_count", f"{total_ads}L")))
    )


def language_accessibility(ads: DataFrame) -> DataFrame:
    """Return the share of active ads with English as a working language by role family and city."""
    return with_english_share(language_counts(ads))


def language_counts(ads: DataFrame) -> DataFrame:
    """Count active ads, and those with English as a working language, by role family and city."""
    return (
        ads.where("active_status")
        .groupBy("role_family", *aliased_columns(city=CITY_OR_UNKNOWN))
        .agg(
            *aliased_columns(
                ad_count="count(*)",
                english_count="count_if(contains(working_language, 'English'))",
            )
        )
    )


def with_english_share(counts: DataFrame) -> DataFrame:
    """Add ``english_percentage`` to the output of :func:`language_counts`."""
    return counts.select(
        "*",
        *aliased_columns(english_percentage=percentage("english_count", "ad_count")),
    )


def role_skill_profiles(
    ads: DataFrame, families: Sequence[str] = MAIN_FAMILIES
) -> DataFrame:
    """Return the percentage of active ads that list each skill, pivoted by role family.

    ``leading_family`` has the highest unrounded share; ties are broken by ``families`` order.
    """
    columns = {family: re.sub(r"\W+", "_", family.lower()) for family in families}
    counts = {
        column: f"count_if(role_family = {literal(family)})"
        for family, column in columns.items()
    }
    family_ads = ads.where("active_status").where(col("role_family").isin(*families))
    skill_counts = (
        family_ads.select(
            "role_family", *aliased_columns(skill=f"explode({_DISTINCT_SKILLS})")
        )
        .groupBy("skill")
        .agg(*aliased_columns(**counts))
    )
    totals = (
        "struct("
        + ", ".join(f"{count} AS `{name}`" for name, count in counts.items())
        + ")"
    )
    shares = {
        family: ratio(f"`{name}`", f"totals.`{name}`")
        for family, name in columns.items()
    }
    max_share = f"array_max(array({', '.join(shares.values())}))"
    leading_family = first_match(
        {family: f"{share} = {max_share}" for family, share in shares.items()}
    )
    percentages = {
        f"{name}_percentage": percentage(f"`{name}`", f"totals.`{name}`")
        for name in counts
    }
    return with_global_aggregates(skill_counts, family_ads, totals=totals).select(
        "skill", *aliased_columns(**percentages, leading_family=leading_family)
    )


def role_seniority_mix(ads: DataFrame) -> DataFrame:
    """Count active ads per role family and experience level, inferring the level from the title."""
    level_rules = {"experience_level": LABEL_RULES["experience_level"]}
    return (
        with_rule_labels(
            ads.where("active_status").select("role_family", "title"), level_rules
        )
        .groupBy("role_family", "experience_level")
        .agg(*aliased_columns(ad_count="count(*)"))
        .select(
            "*",
            *aliased_columns(
                family_ads="sum(ad_count) OVER (PARTITION BY role_family)"
            ),
        )
        .select(
            "*",
            *aliased_columns(family_percentage=percentage("ad_count", "family_ads")),
        )
        .drop("family_ads")
    )


def role_growth(ads: DataFrame, period_days: int = 90) -> DataFrame:
    """Compare each role family's ad count in the table's latest period with the previous period."""
    period = f"datediff(latest_date, publication_date) DIV {period_days}"
    change = "recent_count - earlier_count"
    trends = {"growing": f"{change} > 0", "shrinking": f"{change} < 0"}
    return (
        with_global_aggregates(ads, ads, latest_date="max(publication_date)")
        .select("role_family", *aliased_columns(period=period))
        .groupBy("role_family")
        .agg(
            *aliased_columns(
                recent_count="count_if(period = 0)",
                earlier_count="count_if(period = 1)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                growth_percentage=percentage(change, "earlier_count"),
                trend=first_match(trends, otherwise="'flat'"),
            ),
        )
    )


def approx_distinct_employers(ads: DataFrame) -> DataFrame:
    """Estimate distinct employer counts by family and month, by family, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for coarser grains.
    """
    # Sketches skip empty strings, so hash the name first.
    sketch = f"hll_sketch_agg(nvl2(employer, xxhash64(employer), NULL), {_SKETCH_BITS})"
    month = "coalesce(left(string(publication_date), 7), 'Unknown')"
    return (
        ads.groupBy("role_family", *aliased_columns(month=month))
        .agg(*aliased_columns(ads="count(*)", employers=sketch))
        .rollup("role_family", "month")
        .agg(
            *aliased_columns(
                grain="array('month', 'family', 'total')[bit_count(grouping_id())]",
                ad_count="sum(ads)",
                approx_employers="hll_sketch_estimate(hll_union_agg(employers))",
            )
        )
        .select(
            "grain",
            *aliased_columns(
                role_family="coalesce(role_family, '(all)')",
                publication_month="coalesce(month, '(all)')",
            ),
            "ad_count",
            "approx_employers",
        )
    )


def _count_skill_lists(ads: DataFrame) -> DataFrame:
    """Count ads per sorted, deduplicated skill list."""
    return ads.groupBy(*aliased_columns(skills=f"sort_array({_DISTINCT_SKILLS})")).agg(
        *aliased_columns(ads="count(*)")
    )


def _build_singleton_skill_sets(skill_lists: DataFrame) -> DataFrame:
    empty_sets = skill_lists.selectExpr(
        "ads", "skills AS later", "CAST(array() AS ARRAY<STRING>)"
    )
    return _extend_skill_sets(empty_sets.toDF("ads", "later", "skill_set"))


def _extend_skill_sets(skill_sets: DataFrame) -> DataFrame:
    """Extend each ``skill_set`` by one skill, emitting a row per remaining skill in ``later``."""
    return skill_sets.selectExpr(
        "*", "posexplode(later) AS (position, skill)"
    ).selectExpr(
        "ads",
        "slice(later, position + 2, size(later)) AS later",
        "concat(skill_set, array(skill)) AS skill_set",
    )
