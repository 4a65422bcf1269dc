"""URL allow and block rules, with blocks propagated to aliases. Uses only DataFrame functions.

Two URLs are aliases if a chain of redirects and canonical links connects them, in any direction.
A URL that matches a rule gets that rule's verdict, so an explicit allow overrides any inherited
block. Any other URL is blocked if one of its aliases matches a block rule. Allows are never
inherited, since a page could then bypass a block by declaring an allowed URL as canonical.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from jobtide.functions.urls import resolve_url
from jobtide.operators.graphs import connected_components
from jobtide.operators.joins import lookup, salted_join
from jobtide.sources.scratch import materialize, scratch_folder

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Comments and scripts are matched only so that the tags inside them are skipped.
_LINK_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def build_url_rules(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """Parse rules such as ``example.org/en/`` into ``host``, ``path`` and ``verdict`` columns."""
    rules = [(rule, "allow") for rule in allow] + [(rule, "block") for rule in block]
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows.cast("array<struct<rule: string, verdict: string>>")))
        .selectExpr(
            "substring_index(rule, '/', 1) AS host",
            "regexp_extract(rule, '/.*', 0) AS path",
            "verdict",
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    Links are extracted from each page's ``html``. ``redirects`` is an optional two-column DataFrame
    of absolute source and target URLs, such as a crawler log. Rules also apply to link targets that
    are not in ``pages``. ``blocked_alias`` is the smallest URL from which a block was inherited.

    A rule matches its host and subdomains by path prefix. The longest rule takes precedence, with
    ties resolved in favor of allow rules and then the longer host. A null URL, or one without
    ``://``, has an empty host and path, has no aliases and is allowed. Null HTML has no links. Each
    input row produces one output row regardless of its ID, and other columns are ignored.
    """
    with scratch_folder(pages.sparkSession, "urls") as scratch_dir:
        url = coalesce(col("url").cast("string"), lit("")).alias("url")
        page_links = materialize(
            pages.select("page_id", url, _extract_links("html").alias("links")),
            scratch_dir,
        )
        edges = page_links.select("url", explode("links").alias("link"))
        edges = edges.select("url", expr(resolve_url("url", "link")).alias("target"))
        if redirects is not None:
            edges = edges.union(redirects)
        edges = materialize(edges, scratch_dir)

        edge_urls = edges.select(explode(array("url", "target")))
        rule_matches = materialize(
            _match_url_rules(page_links.select("url").union(edge_urls), rules),
            scratch_dir,
        )
        aliases = connected_components(
            edges.select(_normalize_url("url"), _normalize_url("target")), scratch_dir
        )
        inherited_blocks = _find_blocked_urls(
            rule_matches, materialize(aliases, scratch_dir)
        )

        page_urls = page_links.select("page_id", "url")
        distinct_urls = page_urls.select(
            "url", _normalize_url("url").alias("node")
        ).distinct()
        urls_with_rules = materialize(
            distinct_urls.join(rule_matches, "url", "left"), scratch_dir
        )
        verdicts = salted_join(urls_with_rules, inherited_blocks, "node")
        return materialize(
            salted_join(page_urls, verdicts, "url").select(
                "page_id",
                _extract_host("url").alias("host"),
                _path("url").alias("path"),
                "rule",
                expr(
                    "coalesce(verdict, nvl2(blocked_alias, 'block', 'allow')) AS verdict"
                ),
                expr("IF(rule IS NULL, blocked_alias, NULL) AS blocked_alias"),
            )
        )


def _extract_host(url_col: str) -> Column:
    return translate(regexp_extract(url_col, _HOST_AND_PATH, 1), _UPPER, _LOWER)


def _path(url_col: str) -> Column:
    return regexp_extract(url_col, _HOST_AND_PATH, 2)


def _normalize_url(url_col: str) -> Column:
    """Strip a URL's scheme, default port and fragment. Return null if it has no host."""
    host = nullif(regexp_replace(_extract_host(url_col), ":(80|443)$", ""), lit(""))
    return concat(host, lit("/"), regexp_extract(url_col, r"://[^/?#]*/?([^#]*)", 1))


def _extract_links(html_col: str) -> Column:
    """Extract the unresolved target URLs of canonical links and meta refresh tags."""

    def get_attribute(tag: Column, name: str) -> Column:
        pattern = rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)"""
        return regexp_extract(tag, pattern, 1)

    def extract_target(tag: Column) -> Column:
        is_canonical = get_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        is_refresh = lower(get_attribute(tag, "http-equiv")) == "refresh"
        refresh_target = regexp_extract(
            get_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        raw_url = when(is_canonical, get_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(btrim(raw_url, lit(" \t\r\n")), lit("&amp;"), lit("&"))

    tags = array_remove(
        regexp_extract_all(
            col(html_col).cast("string"), lit(_LINK_META_TAG_PATTERN), 1
        ),
        "",
    )
    return array_compact(transform(tags, extract_target))


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each distinct matching ``url``."""
    rules = rules.where("host != '' AND verdict IN ('allow', 'block')").select(
        translate("host", _UPPER, _LOWER).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(*(substring_index("host", ".", -n - 1) for n in range(max_labels)))
    url_domains = urls.withColumn("host", _extract_host("url")).select(
        "url", explode(array_distinct(domains)).alias("domain")
    )
    precedence = "struct(length(domain || prefix), verdict = 'allow', length(domain))"
    return (
        lookup(url_domains, rules, "domain")
        .where(_path("url").startswith(col("prefix")))
        .groupBy("url")
        .agg(
            expr(
                f"max_by(struct(domain || prefix AS rule, verdict), {precedence}) AS best"
            )
        )
        .select("url", "best.*")
    )


def _find_blocked_urls(rule_matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each blocked or alias ``node`` to the smallest blocked URL in its component."""
    blocked = (
        rule_matches.where("verdict = 'block'")
        .groupBy(_normalize_url("url").alias("node"))
        .agg(F.min("url").alias("blocked_alias"))
        .join(aliases, "node", "left")
    )
    blocked_components = (
        blocked.where("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("blocked_alias").alias("blocked_alias"))
    )
    propagated_blocks = salted_join(aliases, blocked_components, "component", "inner")
    return (
        blocked.where("component IS NULL")
        .unionByName(propagated_blocks)
        .drop("component")
    )
