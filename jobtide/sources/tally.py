"""Metrics collected during a write, avoiding a separate scan."""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation

from jobtide.functions.expressions import aliased_columns

# Per-value memory overhead in a broadcast hash table.
_BYTES_PER_VALUE = 16


class ObservedMetrics:
    """Named aggregates collected during one action on the DataFrame returned by :meth:`of`.

    Spark counts each task in an action's final stage once, regardless of retries, so observe rows
    after the last shuffle when the result must be exact.
    """

    def __init__(self, **aggregates: str):
        self._aggregates = aggregates
        self._observation = Observation()

    def of(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Write the returned DataFrame in its place."""
        return df.observe(self._observation, *aliased_columns(**self._aggregates))

    @cached_property
    def values(self) -> dict[str, Any]:
        """The metric values by name. Access only after the write completes."""
        return self._observation.get

    def __getitem__(self, name: str) -> Any:
        return self.values[name]


def estimate_broadcast_size(columns: list[str]) -> str:
    """Return a SQL aggregate that estimates the broadcast size of ``columns`` in bytes."""
    size_exprs = (
        f"coalesce(octet_length(string({name})), 0) + {_BYTES_PER_VALUE}"
        for name in columns
    )
    return f"coalesce(sum({' + '.join(['0L', *size_exprs])}), 0)"
