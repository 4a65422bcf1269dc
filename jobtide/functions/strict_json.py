"""A strict alternative to ``from_json``.

Spark's built-in readers accept trailing text, reject or mishandle duplicate keys, and coerce numbers
to strings and reformat them. Any of these could change a fingerprint or let a corrupt payload pass
validation. This module instead parses each document once, in Arrow batches, and returns only values
and their types. Business logic stays in Spark.

A path is a dot-separated list of object keys; the empty path refers to the value itself.
"""

import json
import math
import sys
from collections.abc import Callable, Collection, Iterator
from copy import copy
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Sentinel for a missing value or an invalid document, as opposed to JSON null.
_MISSING = ...


class Field(NamedTuple):
    """A function that extracts one value from a parsed document, and the value's Arrow type."""

    read: Callable[[Any], Any]
    arrow_type: pa.DataType


class _NegativeZero(int):
    """The literal ``-0``, which is ``0`` in canonical JSON but keeps its sign in ``str()``."""

    def __str__(self) -> str:
        return "-0"


# Maps parsed Python types to JSON type names.
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    _NegativeZero: "number",
    type(None): "null",
}


def read_json(column: Column | str, field: Field) -> Column:
    """Parse a column of JSON text and read ``field`` from each document.

    If the text is not exactly one JSON value, all fields are treated as missing. NaN and Infinity
    tokens are accepted, and duplicate keys keep their last value.
    """
    read, arrow_type = field

    def read_batch(texts: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        decoder = json.JSONDecoder(
            parse_int=lambda n: _NegativeZero() if n == "-0" else int(n)
        )
        values = [
            read(_parse(decoder, text)) for text in texts.to_numpy(zero_copy_only=False)
        ]
        try:
            return pa.array(values, arrow_type)
        except UnicodeEncodeError:
            return pa.array(_escape_lone_surrogates(values), arrow_type)

    # Mark as nondeterministic, or Catalyst inlines the UDF into every downstream filter and reparses.
    return arrow_udf(read_batch, from_arrow_type(arrow_type)).asNondeterministic()(
        column
    )


def record(**fields: Field) -> Field:
    """Read several fields of the same value into a struct."""
    readers = [field.read for field in fields.values()]
    arrow_type = pa.struct({name: field.arrow_type for name, field in fields.items()})
    return Field(lambda value: tuple([read(value) for read in readers]), arrow_type)


def kind(path: str = "") -> Field:
    """Read the JSON type at ``path``, such as ``object`` or ``null``; SQL null if it is missing."""
    return _field_at_path(
        path, lambda value: JSON_TYPE_NAMES.get(type(value)), pa.string()
    )


def string(path: str = "") -> Field:
    """Read the value at ``path`` if it is a JSON string."""
    return _field_at_path(
        path, lambda value: value if type(value) is str else None, pa.string()
    )


def number_text(path: str = "") -> Field:
    """Read the value at ``path`` as a string if it is a finite JSON number."""

    def read(value: Any) -> str | None:
        if type(value) is float:
            return repr(value) if math.isfinite(value) else None
        return str(value) if type(value) in (int, _NegativeZero) else None

    return _field_at_path(path, read, pa.string())


def has_any_key(keys: Collection[str]) -> Field:
    """Check whether the value is an object with any of ``keys`` at its top level."""
    return Field(
        lambda v: type(v) is dict and not v.keys().isdisjoint(keys), pa.bool_()
    )


def elements(path: str, field: Field) -> Field:
    """Read ``field`` from each element of the array at ``path``; null if it is not an array."""

    def read(value: Any) -> list | None:
        return [field.read(entry) for entry in value] if type(value) is list else None

    return _field_at_path(path, read, pa.list_(field.arrow_type))


def members(field: Field) -> Field:
    """Map each top-level key to ``field`` read from its value; null for a non-object."""

    def read(value: Any) -> list | None:
        return (
            [(k, field.read(v)) for k, v in value.items()]
            if type(value) is dict
            else None
        )

    return Field(read, pa.map_(pa.string(), field.arrow_type))


def canonical_text() -> Field:
    """Serialize any value with sorted keys, no whitespace and minimal escaping.

    Non-finite numbers are written as NaN and Infinity tokens.
    """
    return Field(_canonical_encoder(allow_nan=True), pa.string())


def canonical_object(path: str = "", without: Collection[str] = ()) -> Field:
    """Serialize the object at ``path`` as canonical JSON, excluding the top-level keys ``without``.

    The result is a struct of ``text`` and ``error``. The error is ``not_object``, ``non_finite``,
    or ``invalid_json`` if the object cannot be encoded as UTF-8.
    """
    encode = _canonical_encoder(allow_nan=False)

    def read(value: Any) -> tuple[bytes | None, str | None]:
        if type(value) is not dict:
            return None, "not_object"
        try:
            return (
                encode({k: v for k, v in value.items() if k not in without}).encode(),
                None,
            )
        except UnicodeEncodeError:
            return None, "invalid_json"
        except ValueError:
            return None, "non_finite"

    return _field_at_path(
        path, read, pa.struct({"text": pa.string(), "error": pa.string()})
    )


def _canonical_encoder(allow_nan: bool) -> Callable[[Any], str]:
    # Fingerprints are computed from this canonical form. Changing it invalidates stored hashes.
    encoder = json.JSONEncoder(
        ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=allow_nan
    )

    def encode(value: Any) -> str:
        try:
            return encoder.encode(value)
        except RecursionError:
            return "".join(_encode_deep(value, encoder))

    return encode


def _encode_deep(document: Any, encoder: json.JSONEncoder) -> Iterator[str]:
    """Yield canonical JSON without recursion, using a stack of (prefix, value) pairs."""
    stack = [("", document)]
    while stack:
        prefix, value = stack.pop()
        yield prefix
        if type(value) is dict:
            brackets, entries = "{}", [
                (f"{encoder.encode(k)}:", value[k]) for k in sorted(value)
            ]
        elif type(value) is list:
            brackets, entries = "[]", [("", entry) for entry in value]
        else:
            yield "" if value is _MISSING else encoder.encode(value)
            continue
        yield brackets[0]
        delimited_entries = [
            ("," * (i > 0) + key, entry) for i, (key, entry) in enumerate(entries)
        ]
        stack += [(brackets[1], _MISSING), *reversed(delimited_entries)]


def _parse(decoder: json.JSONDecoder, text: str | None) -> Any:
    try:
        return _MISSING if text is None else decoder.decode(text)
    except ValueError:
        return _MISSING
    except RecursionError:
        return _parse_deep(copy(decoder), text)


def _parse_deep(decoder: json.JSONDecoder, text: str) -> Any:
    """Parse with the Python scanner, which unlike the C one can nest as deeply as memory allows."""
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    except ValueError:
        return _MISSING
    finally:
        sys.setrecursionlimit(original_limit)


def _field_at_path(
    path: str, read: Callable[[Any], Any], arrow_type: pa.DataType
) -> Field:
    keys = path.split(".")

    def read_nested(value: Any) -> Any:
        for key in keys:
            value = value.get(key, _MISSING) if type(value) is dict else _MISSING
        return read(value)

    return Field(read_nested if path else read, arrow_type)


def _escape_lone_surrogates(value: Any) -> Any:
    """Backslash-escape lone surrogates, which JSON allows but UTF-8 cannot encode."""
    if isinstance(value, str):
        return value.encode(errors="backslashreplace").decode()
    if isinstance(value, list | tuple):
        return type(value)(map(_escape_lone_surrogates, value))
    return value
