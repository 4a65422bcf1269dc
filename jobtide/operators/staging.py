"""Parse job ad JSON payloads into typed, cleaned columns.

A field that is missing, masked or of the wrong type becomes null without affecting other fields.
If the payload is not a JSON object, every field is treated as missing.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobtide.functions import strict_json as J
from jobtide.functions.expressions import aliased_columns
from jobtide.functions.text import clean
from jobtide.functions.times import parse_rfc3339, utc_date

IS_OPEN = "source_status = 'ACTIVE'"
UNKNOWN_PLACE = "UNKNOWN"
PLACE_LEVELS = ("country", "county", "municipality", "city")

STAGED_FIELDS = (
    "title",
    "description",
    "employer_name",
    "organisation_number",
    "sector",
    "employment_type",
    "source_url",
    "publication_date",
    "expiry_date",
    "position_count",
)


class _AdField(NamedTuple):
    source: J.Field
    convert: Callable[[str], str]


def _normalise_organisation_number(raw: str) -> str:
    return f"upper(replace({clean(raw)}, ' ', ''))"


def _parse_date(raw: str) -> str:
    return utc_date(parse_rfc3339(raw))


def _parse_position_count(raw: str) -> str:
    count_text = f"coalesce({raw}.number, {raw}.text)"
    return rf"try_cast(regexp_extract({count_text}, r'\A[0-9]{{1,9}}\z', 0) AS INT)"


def _parse_locations(raw: str) -> str:
    """Build SQL that upper-cases and deduplicates locations in order, dropping empty ones."""
    levels = ", ".join(f"upper({clean(f'place.{level}')})" for level in PLACE_LEVELS)
    locations = f"transform({raw}, place -> array({levels}))"
    non_empty = f"filter({locations}, levels -> size(array_compact(levels)) > 0)"
    fields = ", ".join(
        f"coalesce(levels[{index}], '{UNKNOWN_PLACE}') AS {level}"
        for index, level in enumerate(PLACE_LEVELS)
    )
    return f"coalesce(array_distinct(transform({non_empty}, levels -> struct({fields}))), array())"


def _parse_categories(raw: str) -> str:
    """Build SQL that keeps occupation categories with both a type and a code, in source order."""
    categories = f"""transform({raw}, entry -> struct(
        {clean("entry.type")} AS category_type,
        {clean("entry.code")} AS category_code,
        {clean("entry.name")} AS category_name,
        double(entry.score) AS score
    ))"""
    return f"filter({categories}, c -> c.category_type IS NOT NULL AND c.category_code IS NOT NULL)"


_PLACE = J.record(**{level: J.string(level) for level in PLACE_LEVELS})
_CATEGORY = J.record(
    type=J.string("type"),
    code=J.string("code"),
    name=J.string("name"),
    score=J.number_text("score"),
)
_POSITION_COUNT = J.record(
    number=J.number_text("positionCount"), text=J.string("positionCount")
)

_AD_FIELDS = {
    "title": _AdField(J.string("title"), clean),
    "description": _AdField(J.string("description"), clean),
    "employer_name": _AdField(J.string("employer.name"), clean),
    "organisation_number": _AdField(
        J.string("employer.orgnr"), _normalise_organisation_number
    ),
    "sector": _AdField(J.string("sector"), clean),
    "employment_type": _AdField(J.string("engagementType"), clean),
    "source_url": _AdField(J.string("sourceUrl"), clean),
    "publication_date": _AdField(J.string("published"), _parse_date),
    "expiry_date": _AdField(J.string("expires"), _parse_date),
    "position_count": _AdField(_POSITION_COUNT, _parse_position_count),
    "locations": _AdField(J.elements("workLocations", _PLACE), _parse_locations),
    "categories": _AdField(J.elements("categories", _CATEGORY), _parse_categories),
}


def with_ad_fields(
    rows: DataFrame, *names: str, payload: str = "current_payload"
) -> DataFrame:
    """Replace the ``payload`` column with the requested ad fields and add ``active_status``.

    Valid names are those in ``STAGED_FIELDS``, plus ``locations`` and ``categories``. The optimizer
    cannot prune columns or push filters into the parser, so filter first and request only the
    fields you need.
    """
    raw = J.read_json(
        payload, J.record(**{name: _AD_FIELDS[name].source for name in names})
    )
    fields = {name: _AD_FIELDS[name].convert(f"_ad.{name}") for name in names}
    return (
        rows.withColumn("_ad", raw)
        .select("*", *aliased_columns(**fields, active_status=IS_OPEN))
        .drop(payload, "_ad")
    )


def stage_job_ads(current_ads: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one typed row per current ad, open or closed, with any extra fields or columns."""
    extra_ad_fields = (name for name in extra_fields if name in _AD_FIELDS)
    return with_ad_fields(current_ads, *STAGED_FIELDS, *extra_ad_fields).selectExpr(
        "source_job_id",
        *STAGED_FIELDS,
        "active_status",
        "first_seen_at",
        "last_seen_at",
        *extra_fields,
    )
