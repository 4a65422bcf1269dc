"""Change detection by key, and incremental upserts of the affected rows into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobtide.operators.joins import BatchScope
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Transaction
from jobtide.sources.tally import ObservedMetrics

# An ad's content comes from its latest event, so changes can be detected without reading payloads.
AD_VERSION_COLUMNS = (
    "source_job_id",
    "latest_event_id",
    "first_seen_at",
    "last_seen_at",
)


class KeySet:
    """Distinct keys of a single-column DataFrame, materialized and counted, for filtering stored rows."""

    def __init__(self, keys: DataFrame, scratch: Folder):
        metrics = ObservedMetrics(count="count(*)")
        self.rows = materialize(metrics.of(keys.dropna().distinct()), scratch)
        self.count = metrics["count"]
        self.only = BatchScope(self.count).only(self.rows, *keys.columns)

    def replace(
        self, transaction: Transaction, name: str, rows: DataFrame
    ) -> DataFrame:
        """Replace all of a table's rows for these keys with ``rows``."""
        return transaction.upsert(name, rows, self.rows.columns, removed=self.rows)


def get_changed_ad_ids(
    current: DataFrame,
    previous: DataFrame,
    version_exprs: Sequence[str] = AD_VERSION_COLUMNS,
) -> DataFrame:
    """Return the IDs of ads that were added, were removed, or differ in any of ``version_exprs``."""
    combined = current.selectExpr(*version_exprs).union(
        previous.selectExpr(*version_exprs)
    )
    return (
        combined.groupBy(*combined.columns)
        .count()
        .where("count = 1")
        .select("source_job_id")
    )
