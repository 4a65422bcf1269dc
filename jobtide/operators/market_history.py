"""Weekly point-in-time market snapshots, built from advertisement version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobtide.functions.expressions import string_literals, aliased_columns
from jobtide.functions.times import utc_date
from jobtide.operators.history import version_intervals, with_payloads
from jobtide.operators.joins import with_global_aggregates
from jobtide.operators.labels import LABEL_RULES, with_rule_labels
from jobtide.operators.skills import extract_skills
from jobtide.operators.staging import IS_OPEN, UNKNOWN_PLACE, with_ad_fields
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

_DERIVED_DIMENSIONS = string_literals([*LABEL_RULES, "skill"])
_CITIES = (
    f"IF(size(locations) > 0, array_distinct(locations.city), array('{UNKNOWN_PLACE}'))"
)


def weekly_market_history(
    log: DataFrame,
    catalog: DataFrame,
    scratch: Folder,
    log_parts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Count open ads at the end of each UTC week, plus entries and exits, by dimension and value.

    Only versions that are open at the end of at least one week are parsed. Each emits a +1 delta
    in its first week and a -1 after its last, so its cost does not depend on how long it is open.
    """
    week_intervals = materialize(
        version_intervals(log).select(
            "source_job_id",
            "event_id",
            "source_status",
            *aliased_columns(
                first_week=_truncate_to_week("valid_from"),
                end_week=_truncate_to_week("valid_to"),
            ),
        ),
        scratch,
    )
    open_versions = week_intervals.where(
        f"{IS_OPEN} AND first_week IS NOT NULL AND NOT first_week <=> end_week"
    )
    fields = ("title", "description", "locations")
    ads = with_ad_fields(
        with_payloads(open_versions, log_parts or [log]), *fields, payload="payload"
    )
    weekly_deltas = (
        _explode_dimensions(materialize(with_rule_labels(ads), scratch), catalog)
        .selectExpr("*", "stack(2, first_week, 1, end_week, -1) AS (week_start, step)")
        .where("week_start IS NOT NULL")
        .groupBy("dimension", "dimension_value", "week_start", "source_job_id")
        .agg(*aliased_columns(step="sum(step)"))
        .groupBy("dimension", "dimension_value", "week_start")
        .agg(
            *aliased_columns(
                entered="count_if(step > 0)", departed="count_if(step < 0)"
            )
        )
    )
    # Window partitions stay small: each has at most one row per week.
    week_window = "OVER (PARTITION BY dimension, dimension_value ORDER BY week_start)"
    return (
        with_global_aggregates(
            weekly_deltas, week_intervals, last_week="max(first_week)"
        )
        .selectExpr(
            "*",
            f"sum(entered - departed) {week_window} AS open_count",
            f"coalesce(date_sub(lead(week_start) {week_window}, 7), last_week) AS quiet_until",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(quiet_until, week_start), 7)) AS days_later",
        )
        .selectExpr(
            "date_add(week_start, days_later) AS week_start",
            "dimension",
            "dimension_value",
            "open_count",
            "IF(days_later = 0, entered, 0) AS entered_count",
            "IF(days_later = 0, departed, 0) AS left_count",
            f"IF(dimension IN ({_DERIVED_DIMENSIONS}), 'derived', 'source') AS label_source",
        )
        .where("open_count > 0 OR left_count > 0")
    )


def _truncate_to_week(timestamp: str) -> str:
    return f"trunc({utc_date(timestamp)}, 'week')"


def _explode_dimensions(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode ads to one row per version, dimension and distinct value."""
    version_key = ("source_job_id", "first_week", "end_week")
    dimension_arrays = {
        **{name: f"array({name})" for name in LABEL_RULES},
        "city": _CITIES,
        "total": "array('(all)')",
    }
    map_entries = ", ".join(
        f"'{name}', {values}" for name, values in dimension_arrays.items()
    )
    dimensions = ads.selectExpr(
        *version_key, f"explode(map({map_entries})) AS (dimension, values)"
    )
    # Skill extraction is keyed by source_job_id, so pass the composite version key in that column.
    texts = ads.selectExpr(
        f"struct({', '.join(version_key)}) AS source_job_id", "title", "description"
    )
    skills = extract_skills(texts, catalog)
    return dimensions.selectExpr(
        *version_key, "dimension", "explode(values) AS dimension_value"
    ).union(
        skills.selectExpr(
            "source_job_id.*", "'skill'", "canonical_skill_name"
        ).distinct()
    )
