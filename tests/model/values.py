"""Value parsing and normalisation helpers for the reference model."""

import hashlib
import json
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import regex

INVALID = object()
_RFC_3339 = r"(?ai)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"


def parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def as_object(value):
    return value if isinstance(value, dict) else {}


def as_list(value):
    return value if isinstance(value, list) else []


def as_string(value):
    return value if isinstance(value, str) else None


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def walk_json(value):
    yield value
    for child in value.values() if isinstance(value, dict) else as_list(value):
        yield from walk_json(child)


def prepare(value):
    """Return the canonical JSON, SHA-256 hash and reject reason for a parsed payload."""
    if not isinstance(value, dict):
        return None, None, "invalid_json" if value is INVALID else "not_object"
    sanitised = {key: item for key, item in value.items() if key != "contactList"}
    if any(
        isinstance(item, float) and item - item != 0 for item in walk_json(sanitised)
    ):
        return None, None, "non_finite"
    text = canonical(sanitised)
    return text, hashlib.sha256(text.encode()).hexdigest(), None


def strip(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def normalise_whitespace(value):
    if not isinstance(value, str):
        return None
    return strip(regex.sub(r"\p{White_Space}+", " ", value)) or None


def is_blank(text):
    return not (text or "").strip(" ")


def parse_timestamp(value):
    if not isinstance(value, str) or not regex.fullmatch(_RFC_3339, value):
        return None
    try:
        return datetime.fromisoformat(value.upper()).astimezone(UTC)
    except ValueError:
        return None


def percent(numerator, denominator):
    if not denominator:
        return None
    return float(
        (Decimal(100 * numerator) / denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
    )


def max_non_null(*values):
    return max((value for value in values if value is not None), default=None)


def deduplicate_and_sort(rows, column):
    """Deduplicate and sort rows by ``column``, keeping the last row for each value."""
    return [row for _, row in sorted({row[column]: row for row in rows}.items())]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def select_columns(row, columns):
    return tuple(row[column] for column in columns.split())
