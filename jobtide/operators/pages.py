"""Validate the URL, status, body and next link of landed feed responses, and explode their items.

Nothing here shuffles, so bodies and the contact data in them never leave the task that read them.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobtide.functions import strict_json as J
from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.functions.text import strip
from jobtide.functions.times import parse_rfc3339
from jobtide.functions.urls import resolve_same_origin_url, is_safe_url
from jobtide.operators.event_log import ID_REJECT_REASON
from jobtide.operators.payloads import PRIVATE_KEYS, hash_payload

IS_SUCCESS = "outcome IN ('accepted', 'not_modified')"

_STATUS_CLASSES = {
    "not_modified": "status_code = 304",
    "authentication_error": "status_code IN (401, 403)",
    "success": "status_code BETWEEN 200 AND 299",
}

_BODY_ERRORS = {
    "invalid_json": "document.kind IS NULL",
    "not_object": "document.kind != 'object'",
    "items_not_array": "document.item_kinds IS NULL",
    "item_not_object": "size(array_remove(document.item_kinds, 'object')) > 0",
}


@dataclass(frozen=True)
class FeedLayout:
    """Dotted JSON paths to a feed's page-level and item-level fields."""

    page_id: str = "id"
    items: str = "items"
    next_url: str = "next_url"
    event_id: str = "id"
    updated_at: str = "date_modified"
    job_id: str = "ad.uuid"
    status: str = "ad.status"
    payload: str = "ad"
    private_keys: Collection[str] = PRIVATE_KEYS


DEFAULT_LAYOUT = FeedLayout()


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add ``response_class`` from the HTTP status. Timeouts and redirects are request errors."""
    response_class = first_match(_STATUS_CLASSES, otherwise="'request_error'")
    return pages.select("*", *aliased_columns(response_class=response_class))


def audit_page_urls(pages: DataFrame) -> DataFrame:
    """Validate each request URL, adding ``resolved_url`` if valid or ``url_error`` if not.

    A null request URL defaults to the feed URL. Any other must resolve safely to the feed's origin.
    """
    feed_url = strip("feed_url")
    request_url = strip("request_url")
    url_result = f"""CASE
        WHEN NOT {is_safe_url(feed_url)} THEN {_build_url_error_struct("invalid_feed_url")}
        WHEN request_url IS NULL THEN struct({feed_url} AS url, NULL AS error)
        WHEN {request_url} = '' THEN {_build_url_error_struct("blank_url")}
        ELSE {resolve_same_origin_url(feed_url, request_url)}
    END"""
    return pages.selectExpr(
        "*", f"inline(array({url_result})) AS (resolved_url, url_error)"
    )


def validate_pages(pages: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Assign each response an ``outcome``, checking URL, status, body and next link in that order.

    A single invalid item or link rejects the whole page. The result excludes the body and keeps
    the cache validators only for successful responses.
    """
    return _validate_responses(pages, layout)


def split_pages(pages: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Validate responses and map their items to source events, parsing each body once.

    Returns one row per item of an accepted page, with the page's columns repeated. Any other page
    yields one row with a null ``item_pos``. Use :func:`extract_responses` and
    :func:`extract_deliveries` to get the page-level and item-level rows.
    """
    item_spec = J.record(
        source_event_id=J.string(layout.event_id),
        source_job_id=J.string(layout.job_id),
        source_status=J.string(layout.status),
        updated_at=J.string(layout.updated_at),
        ad=J.canonical_object(layout.payload, without=layout.private_keys),
    )
    validated = _validate_responses(
        pages,
        layout,
        feed_page_id=J.string(layout.page_id),
        items=J.elements(layout.items, item_spec),
    )
    page_columns = [column for column in validated.columns if column != "items"]
    return (
        validated.selectExpr(
            *page_columns, "posexplode_outer(items) AS (item_pos, item)"
        )
        .selectExpr(*page_columns, "item_pos", "item.*")
        .select(
            "*",
            *aliased_columns(
                source_updated_at=parse_rfc3339("updated_at"),
                reject_reason=f"IF(item_pos IS NULL, NULL, coalesce(ad.error, {ID_REJECT_REASON}))",
                payload="IF(reject_reason IS NULL, ad.text, NULL)",
                payload_hash=hash_payload("payload"),
            ),
        )
        .drop("updated_at", "ad")
    )


def extract_responses(exploded_pages: DataFrame) -> DataFrame:
    """Return one row per landed response from the result of :func:`split_pages`."""
    return exploded_pages.where("coalesce(item_pos, 0) = 0").select(
        "page_seq", "feed_name", "outcome"
    )


def extract_deliveries(exploded_pages: DataFrame) -> DataFrame:
    """Return the items from the result of :func:`split_pages` as prepared deliveries."""
    return exploded_pages.where("item_pos IS NOT NULL").selectExpr(
        "page_seq AS arrival_seq",
        "item_pos",
        "feed_name",
        "bigint(NULL) AS run_id",
        "source_event_id",
        "source_job_id",
        "feed_page_id",
        "source_status",
        "source_updated_at",
        "fetched_at AS received_at",
        "payload",
        "payload_hash",
        "reject_reason",
    )


def _validate_responses(
    pages: DataFrame, layout: FeedLayout, **extra_fields: J.Field
) -> DataFrame:
    """Validate responses and extract ``extra_fields`` from the bodies of accepted ones."""
    document_spec = J.record(
        kind=J.kind(),
        item_kinds=J.elements(layout.items, J.kind()),
        link_kind=J.kind(layout.next_url),
        link=J.string(layout.next_url),
        **extra_fields,
    )
    request_error = (
        "IF(url_error IS NULL, nullif(response_class, 'success'), 'invalid_url')"
    )
    body = expr(f"IF({request_error} IS NULL, body, NULL)")
    next_link = strip("document.link")
    next_url_result = f"""CASE
        WHEN fault IS NOT NULL OR coalesce(document.link_kind, 'null') = 'null' THEN NULL
        WHEN coalesce({next_link}, '') = '' THEN {_build_url_error_struct("invalid_next_url")}
        ELSE {resolve_same_origin_url("resolved_url", next_link)}
    END"""
    outcome = "coalesce(fault, IF(link_error IS NULL, 'accepted', 'invalid_next_url'))"
    item_count = """CASE outcome
        WHEN 'accepted' THEN size(document.item_kinds) WHEN 'not_modified' THEN 0
    END"""
    return (
        audit_page_urls(classify_responses(pages))
        .withColumn("document", J.read_json(body, document_spec))
        .select(
            "*",
            *aliased_columns(
                fault=f"coalesce({request_error}, {first_match(_BODY_ERRORS)})"
            ),
        )
        .selectExpr("*", f"inline(array({next_url_result})) AS (next_url, link_error)")
        .selectExpr(
            "page_seq",
            "feed_name",
            "fetched_at",
            "status_code",
            "resolved_url",
            f"{outcome} AS outcome",
            f"{item_count} AS item_count",
            "next_url",
            "link_error",
            f"IF({IS_SUCCESS}, etag, NULL) AS etag",
            f"IF({IS_SUCCESS}, last_modified, NULL) AS last_modified",
            *(
                f"IF(outcome = 'accepted', document.{name}, NULL) AS {name}"
                for name in extra_fields
            ),
        )
    )


def _build_url_error_struct(error: str) -> str:
    return f"struct(NULL AS url, '{error}' AS error)"
