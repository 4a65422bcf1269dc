"""RFC 3986 URL resolution and validation as SQL expressions that run in the JVM."""

from jobtide.functions.expressions import first_match, let

# The five components of a URL. Each keeps its delimiter, so an absent one is the empty string.
_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")
_COMPONENT_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
)

# A host or a bracketed IPv6 address, with an optional port and no credentials.
_SAFE_AUTHORITY = r"\A//([^@\[\]]+|\[[0-9A-Fa-f.]*:[0-9A-Fa-f:.]*\](:[0-9]*)?)\z"


def is_safe_url(url: str) -> str:
    """Check for an absolute HTTP(S) URL with no credentials or fragment."""
    return let("parts", _split_url(url), _is_safe("parts"))


def resolve_same_origin_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` and return a struct of ``url`` and ``error``.

    The error is ``unsafe_url`` or ``cross_origin``. On error the URL is null, so that
    credentials in a link cannot leak downstream.
    """
    error = first_match(
        {
            "unsafe_url": f"NOT {_is_safe('target')}",
            "cross_origin": f"{_origin('target')} != {_origin('base')}",
        }
    )
    url = f"IF(error IS NULL, {_joined('target')}, NULL)"
    return _with_resolved_url(
        base_url, link, let("error", error, f"struct({url} AS url, error AS error)")
    )


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` to an absolute URL, without safety or origin checks."""
    return _with_resolved_url(base_url, link, _joined("target"))


def _with_resolved_url(base_url: str, link: str, body: str) -> str:
    resolved = let("target", _resolve("base", "link"), body)
    return let("base", _split_url(base_url), let("link", _split_url(link), resolved))


def _joined(parts: str) -> str:
    return (
        "concat(" + ", ".join(f"{parts}.{component}" for component in _COMPONENTS) + ")"
    )


def _split_url(url: str) -> str:
    components = (
        f"regexp_extract(whole, r'{_COMPONENT_PATTERN}', {group}) AS `{component}`"
        for group, component in enumerate(_COMPONENTS, start=1)
    )
    return let("whole", url, f"struct({', '.join(components)})")


def _is_safe(parts: str) -> str:
    return f"""(
        lower({parts}.scheme) IN ('http:', 'https:')
        AND {parts}.authority RLIKE r'{_SAFE_AUTHORITY}'
        AND {parts}.fragment IN ('', '#')
    )"""


def _origin(parts: str) -> str:
    return f"lower({parts}.scheme || {parts}.authority)"


def _resolve(base: str, link: str) -> str:
    is_absolute = f"({link}.scheme != '' OR {link}.authority != '')"
    inherits_path = f"(NOT {is_absolute} AND {link}.path = '')"
    base_dir = (
        rf"IF({base}.path = '', '/', regexp_extract({base}.path, r'(?s)\A.*/', 0))"
    )
    prefix = f"IF({is_absolute} OR startswith({link}.path, '/'), '', {base_dir})"
    return f"""struct(
        lower(IF({link}.scheme = '', {base}.scheme, {link}.scheme)) AS scheme,
        IF({is_absolute}, {link}.authority, {base}.authority) AS authority,
        IF({inherits_path}, {base}.path, {_remove_dot_segments(f"{prefix} || {link}.path")}) AS path,
        IF({inherits_path} AND {link}.query = '', {base}.query, {link}.query) AS query,
        IF({link}.fragment = '#', '', {link}.fragment) AS fragment
    )"""


def _remove_dot_segments(path: str) -> str:
    """Resolve the ``.`` and ``..`` segments of an absolute path; ``..`` stops at the root.

    The accumulator is copied for every segment, so paths without dot segments are not split.
    """
    terminated_path = rf"regexp_replace({path}, r'/\.\.?\z', '$0/')"
    segments = let(
        "whole",
        terminated_path,
        r"split(whole, '/', IF(whole RLIKE r'(?:\A|/)\.\.?(?:/|\z)', -1, 1))",
    )
    return f"""aggregate(
        {segments},
        CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
            ELSE array_append(kept, segment)
        END,
        kept -> array_join(kept, '/')
    )"""
