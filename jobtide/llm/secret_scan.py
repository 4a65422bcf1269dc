"""Detect and redact secrets.

Credential assignments, access key ids and long hex strings are detected by regex alone. Private
keys and signed tokens look like any other encoded data, so candidates are decoded and reported only
if :mod:`~.key_formats` can parse them. A key may start at any offset in a run of base64 or hex, be
line-wrapped at any width and be base64-encoded any number of times. A vectorised prefilter first
selects the few texts that could contain a match.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from jobtide.llm.key_formats import (
    from_base64,
    is_signed_token,
    find_private_keys,
    parse_leading_key,
)
from jobtide.llm.tasks import make_text_udf, text_of

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"

_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ARMOUR = r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]|-(?!----))*+)-----END \1-----"
_ARMOUR_HEADER = r"(?m)^.*?: .*$|^[ \t]*=\S{4}[ \t]*$"
_BASE64_START = rf"(?:[\w+/-](?:{_LINE_BREAK})?){{40}}"
_BASE64 = (
    rf"(?<![\w+/-])(?={_BASE64_START})[\w+/-]++(?:{_LINE_BREAK}[\w+/-]++)*+={{0,2}}"
)
_HEX_GAP = rf":?{_LINE_BREAK}:?|:"
_HEX_START = rf"(?:[0-9A-Fa-f](?:{_HEX_GAP})?){{48}}"
_HEX_BYTES = rf"(?={_HEX_START})[0-9A-Fa-f]++(?:(?:{_HEX_GAP})[0-9A-Fa-f]++)*+"
_JWT = r"(?<![\w-])(?=(e[wy][\w-]{10,}\.[\w-]*\.[\w-]{40,}))"

# Every detectable secret contains a match for at least one of these patterns.
_PREFILTER_PATTERNS = (
    _ASSIGNMENT,
    _ACCESS_KEY,
    _HEX,
    "-----BEGIN ",
    _BASE64_START,
    _HEX_START,
)

_Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(text: Column | str) -> Column:
    """Return an array of secret spans, each with ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points of the full text. Spans are sorted by start, with ``PATTERN_KINDS``
    first on ties, in that order. Spans of different kinds may overlap. A null or empty text has no
    spans. Time and memory are linear in the text length.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row in _find_candidate_rows(texts):
            spans_by_row[row] = _find_secret_spans(texts[row].as_py())
        return pa.array(spans_by_row, _SPANS_TYPE)

    return make_text_udf(scan, "array<struct<kind string, start long, end long>>")(
        text_of(text)
    )


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows are preserved, including duplicates. Null texts, texts without secrets and other
    columns are unchanged, except that invalid UTF-8 in ``text`` is repaired. Empty input gives
    empty output.
    """

    def redact(texts: pa.Array) -> pa.Array:
        rows = _find_candidate_rows(texts)
        masked = pa.array(
            [_mask_secrets(texts[row].as_py(), mask) for row in rows], texts.type
        )
        return pc.replace_with_mask(texts, np.isin(np.arange(len(texts)), rows), masked)

    redacted = make_text_udf(redact, "string")(text_of("text"))
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _find_candidate_rows(texts: pa.Array) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(_PREFILTER_PATTERNS))
    ).tolist()


def _iter_matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _find_secret_spans(text: str) -> list[_Span]:
    assignments = (
        m
        for m in _iter_matches(_ASSIGNMENT, text)
        if len(m[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _iter_matches(_ACCESS_KEY, text), _iter_matches(_HEX, text)),
    )
    regex_spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(
        [*regex_spans, *_find_validated_spans(text)], key=lambda span: span[1]
    )


def _mask_secrets(text: str, mask: str) -> str:
    clean_segments, max_end = [], 0
    for _, start, end in _find_secret_spans(text):
        if start > max_end or not clean_segments:
            clean_segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*clean_segments, text[max_end:]])


def _find_validated_spans(text: str) -> Iterator[_Span]:
    """Yield spans of structurally valid keys and tokens, skipping any nested in another span."""
    spans = [
        *_find_armoured_keys(text),
        *_find_signed_tokens(text),
        *_scan_hex(text),
        *_scan_base64(text),
    ]
    max_end = 0
    for span in sorted(spans, key=lambda span: (span[1], -span[2])):
        if span[2] > max_end:
            max_end = span[2]
            yield span


def _find_armoured_keys(text: str) -> Iterator[_Span]:
    for match in _iter_matches(_ARMOUR, text):
        block = re.sub(_LINE_BREAK, "\n", match[2])
        data = from_base64("".join(re.sub(_ARMOUR_HEADER, "", block).split()))
        if key := parse_leading_key(data):
            yield key.kind, *match.span()
        elif (
            "Proc-Type: 4,ENCRYPTED" in block and len(data) >= 48 and len(data) % 8 == 0
        ):
            yield "encrypted_private_key", *match.span()


def _find_signed_tokens(text: str) -> Iterator[_Span]:
    for match in _iter_matches(_JWT, text):
        if is_signed_token(match[1]):
            yield "signed_token", *match.span(1)


class _UnwrappedRun:
    """A run of encoded data with line breaks and separators removed."""

    def __init__(self, match: re.Match, separator_pattern: str):
        normalized = re.sub(
            separator_pattern, lambda separator: " " * len(separator[0]), match[0]
        )
        lines = list(_iter_matches(r"\S+", normalized))
        self.joined = "".join(line[0] for line in lines)
        self._ends = list(accumulate(len(line[0]) for line in lines))
        self._ends_in_text = [match.start() + line.end() for line in lines]

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``joined`` to offsets in the original text, including trailing padding."""
        end += len(self.joined[end : end + 2]) - len(
            self.joined[end : end + 2].lstrip("=")
        )
        return self._place(start), self._place(end - 1) + 1

    def _place(self, offset: int) -> int:
        line_index = bisect_right(self._ends, offset)
        return self._ends_in_text[line_index] - (self._ends[line_index] - offset)


def _scan_hex(text: str) -> Iterator[_Span]:
    for run in (
        _UnwrappedRun(match, _HEX_GAP) for match in _iter_matches(_HEX_BYTES, text)
    ):
        for shift in range(2):
            digits = run.joined[shift:]
            for offset, key in find_private_keys(
                bytes.fromhex(digits[: len(digits) // 2 * 2])
            ):
                yield key.kind, *run.span(
                    shift + 2 * offset, shift + 2 * (offset + key.size)
                )


def _scan_base64(text: str) -> Iterator[_Span]:
    """Recursively scan base64 runs for keys and tokens.

    All four alignments are tried because preceding characters may shift a key's 4-character groups.
    The recursion terminates because each decode shortens the input.
    """
    for run in (
        _UnwrappedRun(match, _LINE_BREAK) for match in _iter_matches(_BASE64, text)
    ):
        for shift in range(4):
            data = from_base64(run.joined[shift:])
            key_spans = (
                (key.kind, offset, offset + key.size)
                for offset, key in find_private_keys(data)
            )
            for kind, start, end in (
                *key_spans,
                *_find_validated_spans(data.decode("latin-1")),
            ):
                yield kind, *run.span(
                    shift + start * 4 // 3, shift + (end * 4 + 2) // 3
                )
