"""Track the cursor from which each feed resumes polling."""

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.pages import IS_SUCCESS


def upsert_progress(progress: DataFrame, cursors: DataFrame) -> DataFrame:
    """Upsert ``cursors`` into the progress table, keyed by ``feed_name``."""
    unchanged = progress.join(cursors.select("feed_name"), "feed_name", "left_anti")
    return unchanged.unionByName(cursors, allowMissingColumns=True)


def advance_progress(
    progress: DataFrame, exploded_pages: DataFrame, all_are_new: bool = False
) -> DataFrame:
    """Advance each feed's cursor to its latest successful response, ignoring failures.

    After a 304 or at the end of the feed, the cursor stays on the same page, to be polled again.
    The poll and event timestamps are high-water marks, so replaying responses changes neither.
    Each cursor stores the ``page_seq`` that set it. A response with a lower one cannot rewind it,
    unless the caller sets ``all_are_new`` to indicate that no response is a replay.
    """
    cursor = "struct(coalesce(next_url, resolved_url) AS next_url, etag, last_modified, page_seq)"
    successful_polls = exploded_pages.where(IS_SUCCESS).selectExpr(
        "feed_name",
        "page_seq AS precedence",
        f"{cursor} AS cursor",
        "fetched_at AS last_successful_poll_at",
        "IF(reject_reason IS NULL, source_updated_at, NULL) AS last_event_source_time",
        "current_timestamp() AS updated_at",
    )
    stored_page_seq = "page_seq" if "page_seq" in progress.columns else "bigint(NULL)"
    stored_cursors = progress.selectExpr(
        "feed_name",
        f"IF({all_are_new}, NULL, {stored_page_seq}) AS precedence",
        f"struct(next_url, etag, last_modified, {stored_page_seq} AS page_seq) AS cursor",
        "last_successful_poll_at",
        "last_event_source_time",
        "updated_at",
    )
    # Wrap precedence in a struct so a null sorts below any response instead of being ignored.
    return (
        successful_polls.union(stored_cursors)
        .groupBy("feed_name")
        .agg(
            *aliased_columns(
                cursor="max_by(cursor, struct(precedence))",
                last_successful_poll_at="max(last_successful_poll_at)",
                last_event_source_time="max(last_event_source_time)",
                updated_at="max_by(updated_at, struct(precedence))",
            )
        )
        .selectExpr(
            "feed_name",
            "cursor.next_url",
            "cursor.etag",
            "cursor.last_modified",
            "last_successful_poll_at",
            "last_event_source_time",
            "updated_at",
            "cursor.page_seq",
        )
    )
