"""Helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Turn ``name="SQL expression"`` pairs into columns for ``select`` or ``agg``."""
    return [
        expr(f"({expression}) AS `{name}`") for name, expression in expressions.items()
    ]


def literal(text: str) -> str:
    """Quote text as a string literal, escaping dollar signs to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Quote strings as a comma-separated list, for use with ``IN``."""
    return ", ".join(map(literal, values))


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({string_literals(values)}) AS ARRAY<STRING>)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``. An empty list evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def first_match(conditions: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Return the label of the first true condition, falling back to the ``otherwise`` expression."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def all_matches(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels of all true conditions."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({labels}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
