"""Read-only inspection of landed responses and delivered payloads.

Duplicate input rows produce one result row. Deduplication runs after response bodies and contact
data have been removed.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import graphs, monitoring, pages, payloads
from jobtide.sources.tables import DELIVERIES, FEED_PAGES


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as success, not modified, authentication error or request error."""
    classified = pages.classify_responses(FEED_PAGES.read(spark, data_dir))
    return classified.select(
        "page_seq", "feed_name", "status_code", "response_class"
    ).distinct()


def audit_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's resolved request URL, or the reason it is unsafe or external."""
    audited = pages.audit_page_urls(FEED_PAGES.read(spark, data_dir))
    return audited.select("page_seq", "resolved_url", "url_error").distinct()


def validate_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response's URL, HTTP status, JSON structure and next link."""
    validated = _read_validated_pages(spark, data_dir)
    return validated.drop(
        "fetched_at", "status_code", "resolved_url", "link_error"
    ).distinct()


def resolve_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved next URL, link error and end-of-feed flag for otherwise valid pages."""
    return (
        _read_validated_pages(spark, data_dir)
        .where("outcome IN ('accepted', 'invalid_next_url')")
        .selectExpr(
            "page_seq",
            "next_url",
            "link_error",
            "next_url IS NULL AND link_error IS NULL AS end_of_feed",
        )
        .distinct()
    )


def map_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the items of accepted pages to source event fields, keeping each item's position."""
    items = pages.extract_deliveries(
        pages.split_pages(FEED_PAGES.read(spark, data_dir))
    )
    return (
        items.drop("feed_name", "run_id", "payload")
        .withColumnRenamed("arrival_seq", "page_seq")
        .distinct()
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise poll outcomes, the last HTTP status and consecutive failures per feed."""
    return monitoring.feed_poll_health(_read_validated_pages(spark, data_dir))


def feed_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each landed page's next links to the end of the feed, a missing page or a cycle."""
    return graphs.resolve_page_chains(_read_validated_pages(spark, data_dir))


def prepare_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each delivered payload's contact list and return its canonical text and hash."""
    deliveries = DELIVERIES.read(spark, data_dir).select("arrival_seq", "payload")
    return payloads.prepare_payloads(deliveries).distinct()


def _read_validated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.validate_pages(FEED_PAGES.read(spark, data_dir))
