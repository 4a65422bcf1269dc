"""Reference implementations for parsing and validating landed feed responses."""

from itertools import groupby
from urllib.parse import urljoin, urlsplit

from tests.model import values as v


def _get_origin(url):
    """Return the URL's origin, or None if the URL is invalid or unsafe."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return None
    is_safe = (
        parts.scheme in ("http", "https")
        and "@" not in parts.netloc
        and not parts.fragment
    )
    return (parts.scheme, parts.netloc.lower()) if is_safe and parts.netloc else None


def _resolve_link(base, link):
    try:
        url = urljoin(base.removesuffix("#"), v.strip(link)).removesuffix("#")
    except ValueError:
        return None, "unsafe_url"
    if _get_origin(url) == _get_origin(base):
        return url, None
    return None, "cross_origin" if _get_origin(url) else "unsafe_url"


def _resolve_request_url(page):
    base = v.strip(page["feed_url"])
    if not _get_origin(base):
        return None, "invalid_feed_url"
    if page["request_url"] is None:
        return base, None
    link = v.strip(page["request_url"])
    return _resolve_link(base, link) if link else (None, "blank_url")


def _validate_page(page):
    url, url_error = _resolve_request_url(page)
    status = page["status_code"]
    body = v.parse_json(page["body"])
    items = v.as_object(body).get("items")
    link = v.as_object(body).get("next_url")
    conditions = {
        "invalid_url": url_error,
        "not_modified": status == 304,
        "authentication_error": status in (401, 403),
        "request_error": status not in range(200, 300),
        "invalid_json": body is v.INVALID,
        "not_object": not isinstance(body, dict),
        "items_not_array": not isinstance(items, list),
        "item_not_object": any(not isinstance(item, dict) for item in v.as_list(items)),
    }
    outcome = next((name for name, matched in conditions.items() if matched), None)
    next_url = link_error = None
    if not outcome and link is not None:
        next_url, link_error = (
            _resolve_link(url, link)
            if v.normalise_whitespace(link)
            else (None, "invalid_next_url")
        )
    outcome = outcome or ("invalid_next_url" if link_error else "accepted")
    return page | {
        "url": url,
        "url_error": url_error,
        "outcome": outcome,
        "ok": outcome in ("accepted", "not_modified"),
        "next_url": next_url,
        "link_error": link_error,
        "page_id": v.as_string(v.as_object(body).get("id")),
        "items": items if outcome == "accepted" else [],
    }


def pages(tables):
    return [
        _validate_page(page)
        for page in v.deduplicate_and_sort(tables["feed_pages"], "page_seq")
    ]


def validate_delivery(delivery, ad):
    """Return the delivery with its prepared payload, payload hash and rejection reason."""
    payload, digest, reason = v.prepare(ad)
    for column, error in (
        ("source_event_id", "blank_event_id"),
        ("source_job_id", "blank_job_id"),
    ):
        reason = reason or (error if v.is_blank(delivery[column]) else None)
    digest = None if reason else digest
    return delivery | {"payload": payload, "payload_hash": digest, "reason": reason}


def items(tables):
    for page in pages(tables):
        for position, item in enumerate(page["items"]):
            ad = v.as_object(item.get("ad"))
            delivery = {
                "feed_name": page["feed_name"],
                "page_seq": page["page_seq"],
                "item_pos": position,
                "source_event_id": v.as_string(item.get("id")),
                "source_job_id": v.as_string(ad.get("uuid")),
                "feed_page_id": page["page_id"],
                "source_status": v.as_string(ad.get("status")),
                "source_updated_at": v.parse_timestamp(item.get("date_modified")),
                "received_at": page["fetched_at"],
            }
            yield validate_delivery(delivery, item.get("ad"))


def audit_page_urls(tables):
    return [v.select_columns(page, "page_seq url url_error") for page in pages(tables)]


def validate_feed_pages(tables):
    return [
        (
            (*v.select_columns(p, "page_seq feed_name outcome"), None, None, None, None)
            if not p["ok"]
            else (
                *v.select_columns(p, "page_seq feed_name outcome"),
                len(p["items"]),
                *v.select_columns(p, "next_url etag last_modified"),
            )
        )
        for p in pages(tables)
    ]


def resolve_next_links(tables):
    return [
        (
            *v.select_columns(p, "page_seq next_url link_error"),
            not p["next_url"] and not p["link_error"],
        )
        for p in pages(tables)
        if p["outcome"] in ("accepted", "invalid_next_url")
    ]


def map_feed_items(tables):
    columns = """page_seq item_pos source_event_id source_job_id feed_page_id source_status
        source_updated_at received_at payload_hash reason"""
    return [v.select_columns(item, columns) for item in items(tables)]


def feed_poll_health(tables):
    for feed_name, polls in v.group_by(pages(tables), "feed_name").items():
        outcomes = [poll["outcome"] for poll in polls]
        failure_streaks = [
            0 if ok else len(list(run)) for ok, run in groupby(p["ok"] for p in polls)
        ]
        fetch_times = [poll["fetched_at"] for poll in polls]
        yield (
            *(
                feed_name,
                outcomes.count("accepted"),
                outcomes.count("not_modified"),
                sum(failure_streaks),
            ),
            *(
                outcomes.count("authentication_error"),
                min(fetch_times),
                max(fetch_times),
            ),
            *(polls[-1]["status_code"], failure_streaks[-1], max(failure_streaks)),
        )


def feed_page_chains(tables):
    accepted = [page for page in pages(tables) if page["outcome"] == "accepted"]
    links = {(page["feed_name"], page["url"]): page["next_url"] for page in accepted}
    for feed, start in links:
        url, hops = start, 0
        while (feed, links[feed, url]) in links and hops <= len(links):
            url, hops = links[feed, url], hops + 1
        if hops > len(links):
            yield feed, start, "loop", None, None
        else:
            yield feed, start, "gap" if links[feed, url] else "feed_end", url, hops


def prepare_payloads(tables):
    rows = v.deduplicate_and_sort(tables["deliveries"], "arrival_seq")
    return [
        (row["arrival_seq"], *v.prepare(v.parse_json(row["payload"]))) for row in rows
    ]


def prepare_minimised(text):
    value = v.parse_json(text)
    if "contactList" in v.as_object(value):
        return None, None, "not_minimised"
    return v.prepare(value)
