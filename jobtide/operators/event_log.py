"""Idempotent appends to the immutable event log: the first valid delivery of an event id wins.

Deliveries are ordered by ``arrival_seq``, then ``item_pos``; rows equal in both are duplicates.
Deduplication uses only ids and timestamps, so payloads are shuffled only once, when appended.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobtide.errors import RejectedInputError
from jobtide.functions.expressions import first_match, aliased_columns
from jobtide.functions.text import is_blank
from jobtide.operators.joins import BatchScope
from jobtide.operators.payloads import prepare_payloads
from jobtide.operators.running import OrderedGroups, first_before, row_position

ID_REJECT_REASON = first_match(
    {
        "blank_event_id": is_blank("source_event_id"),
        "blank_job_id": is_blank("source_job_id"),
    }
)

MAX_EVENT_ID = 2**63 - 1

_ARRIVAL_ORDER = ["arrival_seq", "item_pos"]

# Gaps in one batch's arrival sequence may consume at most this fraction of the remaining event ids.
_USABLE_ID_FRACTION = 2**-16


class Arrivals(NamedTuple):
    """Statistics for a delivery batch: row count and arrival sequence range."""

    row_count: int
    first: int
    last: int
    items_per_arrival: int

    @classmethod
    def of(cls, deliveries: DataFrame) -> "Arrivals":
        """Compute statistics for prepared deliveries.

        Rejects the batch if any ``arrival_seq`` or ``received_at`` is null.
        """
        null_count, *stats = deliveries.selectExpr(
            "count_if(arrival_seq IS NULL OR received_at IS NULL)",
            "count(*)",
            "coalesce(min(arrival_seq), 0)",
            "coalesce(max(arrival_seq), 0)",
            "coalesce(max(item_pos), 0) + 1",
        ).first()
        if null_count:
            raise RejectedInputError({"null_required": null_count})
        return cls(*stats)

    def are_dense(self, base_id: int) -> bool:
        """Return whether enough ids remain above ``base_id`` to derive them from the sequence."""
        return self._span <= (MAX_EVENT_ID - base_id) * _USABLE_ID_FRACTION

    def last_id(self, base_id: int) -> int:
        """Return the highest id that :func:`assign_delivery_ids` can assign."""
        return base_id + (self._span if self.are_dense(base_id) else self.row_count)

    @property
    def _span(self) -> int:
        return (self.last - self.first + 1) * self.items_per_arrival


def prepare_deliveries(deliveries: DataFrame) -> DataFrame:
    """Minimise and hash each payload, and set ``reject_reason`` on invalid deliveries."""
    return prepare_payloads(deliveries).selectExpr(
        "arrival_seq",
        "0 AS item_pos",
        "string(NULL) AS feed_name",
        "run_id",
        "source_event_id",
        "source_job_id",
        "feed_page_id",
        "source_status",
        "source_updated_at",
        "received_at",
        "payload",
        "payload_hash",
        f"coalesce(reject_reason, {ID_REJECT_REASON}) AS reject_reason",
    )


def get_max_event_id(log: DataFrame, current: DataFrame | None = None) -> int:
    """Return the high-water mark above which new event ids are assigned.

    Pointers in ``current`` are included so that a new event cannot reuse a missing event's id.
    Unreachably high pointers are ignored, or one corrupt row could exhaust the id space.
    """
    max_id = log.selectExpr("coalesce(max(event_id), 0)").first()[0]
    if current is None:
        return max_id
    dangling = current.where(
        f"latest_event_id BETWEEN {max_id} AND {MAX_EVENT_ID // 2}"
    )
    return dangling.selectExpr(f"coalesce(max(latest_event_id), {max_id})").first()[0]


def assign_delivery_ids(
    deliveries: DataFrame, arrivals: Arrivals, base_id: int
) -> DataFrame:
    """Add a ``delivery_id`` to each prepared delivery, used as its event id if it is inserted.

    Ids start at ``base_id + 1``, increase in arrival order and do not depend on partitioning. They
    are derived from the arrival sequence without a shuffle, unless the sequence is too sparse.
    """
    row_count, first_seq, _, items_per_arrival = arrivals
    if arrivals.are_dense(base_id):
        offset = f"(arrival_seq - ({first_seq}L)) * {items_per_arrival} + item_pos"
        return deliveries.select(
            "*", *aliased_columns(delivery_id=f"{base_id + 1}L + {offset}")
        )

    sort_keys = deliveries.selectExpr(*_ARRIVAL_ORDER, f"{base_id}L AS above")
    ids = (
        OrderedGroups.of(
            sort_keys.distinct(), ["above"], _ARRIVAL_ORDER, sort_keys, row_count
        )
        .with_running(position=row_position())
        .to_frame()
        .selectExpr(*_ARRIVAL_ORDER, "above + position AS delivery_id")
    )
    return deliveries.join(ids, _ARRIVAL_ORDER)


def classify_deliveries(
    deliveries: DataFrame, log: DataFrame, scope: BatchScope
) -> DataFrame:
    """Add an ``outcome`` and the logged event, as the struct ``kept``, to each distinct delivery.

    Deliveries must already have a ``delivery_id``. The outcome is ``inserted``, ``duplicate`` or
    the reject reason. A rejected delivery does not reserve its event id, and a duplicate resolves
    to the first-written event even if its own content differs.
    """
    existing = scope.narrow(log, deliveries, "source_event_id").select(
        "source_event_id",
        *aliased_columns(
            delivery_id="event_id",
            claim=_build_event_struct("event_id", "ingested_at", "log"),
        ),
    )
    candidate_event = f"IF(reject_reason IS NULL, {_build_event_struct('delivery_id', 'received_at', 'delivery')}, NULL)"
    incoming = (
        deliveries.drop("payload")
        .distinct()
        .select("*", *aliased_columns(claim=candidate_event))
    )
    events = incoming.unionByName(existing, allowMissingColumns=True)
    outcome = "coalesce(reject_reason, IF(earlier IS NULL, 'inserted', 'duplicate'))"
    logged_event = "IF(reject_reason IS NULL, coalesce(earlier, claim), NULL)"
    return (
        OrderedGroups.of(
            events, ["source_event_id"], ["delivery_id"], deliveries, scope.row_count
        )
        .with_running(earlier=first_before("claim"))
        .to_frame()
        .where("arrival_seq IS NOT NULL")
        .select("*", *aliased_columns(outcome=outcome, kept=logged_event))
        .drop("claim", "earlier")
    )


def deliveries_to_events(deliveries: DataFrame) -> DataFrame:
    """Map distinct valid deliveries to the log schema, using ``received_at`` as ingestion time."""
    return (
        deliveries.where("reject_reason IS NULL")
        .selectExpr(
            "delivery_id AS event_id",
            "source_event_id",
            "source_job_id",
            "feed_page_id",
            "source_status",
            "source_updated_at",
            "received_at AS ingested_at",
            "payload_hash",
            "payload",
        )
        .dropDuplicates(["event_id"])
        .withColumn("contact_data_removed", lit(True))
    )


def get_new_events(deliveries: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the rows to append to the log."""
    inserted_ids = classified.where("outcome = 'inserted'").selectExpr(
        "delivery_id AS event_id"
    )
    return deliveries_to_events(deliveries).join(inserted_ids, "event_id", "left_semi")


def find_redelivery_conflicts(classified: DataFrame) -> DataFrame:
    """Find duplicates that differ from the logged event in ad, status, source time or payload."""
    differences = {
        "job_differs": "NOT source_job_id <=> kept.source_job_id",
        "status_differs": "NOT source_status <=> kept.source_status",
        "time_differs": "NOT source_updated_at <=> kept.source_updated_at",
        "payload_differs": "NOT payload_hash <=> kept.payload_hash",
    }
    return (
        classified.where("outcome = 'duplicate'")
        .select(
            "arrival_seq",
            "source_event_id",
            *aliased_columns(kept_from="kept.origin", **differences),
        )
        .where(" OR ".join(differences))
    )


def _build_event_struct(event_id: str, ingested_at: str, origin: str) -> str:
    return f"""struct(
        {event_id} AS event_id, source_job_id, source_status, source_updated_at,
        {ingested_at} AS ingested_at, payload_hash, '{origin}' AS origin
    )"""
