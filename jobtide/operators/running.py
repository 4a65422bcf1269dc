"""Window functions over skewed groups that may be too large for one task.

A standard window sends a whole group to one task, and one advertisement, feed or role family can
account for a third of a table. This module splits large groups into consecutive slices, evaluates
the window per slice, and propagates results across slices using a one-row summary of each. Results
are exact for any slice boundaries. If no group is large, the plan is just the standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from jobtide.functions.expressions import aliased_columns
from jobtide.session import SLICE_ROWS, get_setting

# Beyond this many boundaries, the slice size increases instead of the slice count. This bounds
# everything that is sampled, collected or broadcast in this module.
MAX_CUTS = 20_000
_SAMPLES_PER_SLICE = 25

_PRECEDING_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_ALL_ROWS_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value``, defined by three SQL templates for sliced evaluation.

    ``summary`` aggregates a slice to one value. ``scan`` runs both over the rows within a slice
    (``near``) and over a group's slice summaries (``far``). ``combine`` merges the two results.
    """

    value: str
    summary: str
    scan: str
    combine: str


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    combine = "({value}) + coalesce({near}, 0) + coalesce({far}, 0)"
    return WindowFunction(
        value, "sum({value})", "sum({value}) " + _PRECEDING_ROWS_FRAME, combine
    )


def row_position() -> WindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum("1L")


def max_before(value: str) -> WindowFunction:
    """Return the maximum ``value`` over the preceding rows."""
    scan = "max({value}) " + _PRECEDING_ROWS_FRAME
    return WindowFunction(value, "max({value})", scan, "greatest({near}, {far})")


def first_before(value: str) -> WindowFunction:
    """Return the first non-null ``value`` in the preceding rows."""
    return WindowFunction(
        value,
        "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        "first({value}, true) " + _PRECEDING_ROWS_FRAME,
        "coalesce({far}, {near})",
    )


def lag_value(value: str) -> WindowFunction:
    """Return ``value`` from the previous row."""
    scan = "lag({value}) OVER ({window})"
    return WindowFunction(
        _wrap_nullable(value),
        "max_by({value}, {order})",
        scan,
        "coalesce({near}, {far}).boxed",
    )


def lead_value(value: str) -> WindowFunction:
    """Return ``value`` from the next row."""
    scan = "lead({value}) OVER ({window})"
    return WindowFunction(
        _wrap_nullable(value),
        "min_by({value}, {order})",
        scan,
        "coalesce({near}, {far}).boxed",
    )


def last_value(value: str) -> WindowFunction:
    """Return ``value`` from the last row of the group."""
    scan = "last({value}) " + _ALL_ROWS_FRAME
    return WindowFunction(
        _wrap_nullable(value),
        "max_by({value}, {order})",
        scan,
        "coalesce({far}, {near}).boxed",
    )


def _wrap_nullable(value: str) -> str:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return f"struct({value} AS boxed)"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, ascending with nulls first.

    Successive calls to :meth:`with_running` share one shuffle.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_from: DataFrame | None = None,
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Detect large groups in ``df`` and split them into slices.

        This samples the data, and counts it unless ``row_count`` is given. If ``df`` is expensive
        to compute, pass a cheaper DataFrame with similar keys and order values as ``sample_from``.
        """
        groups = cls(df, tuple(keys), tuple(order), is_sliced=False)
        sample_source = df if sample_from is None else sample_from
        return groups._sliced_like(
            sample_source, sample_source.count() if row_count is None else row_count
        )

    def where(self, condition: str) -> "OrderedGroups":
        """Filter the rows before subsequent window functions are applied."""
        return replace(self, rows=self.rows.where(condition))

    def with_running(self, **columns: WindowFunction) -> "OrderedGroups":
        """Add the named window functions as columns."""
        return replace(self, rows=self._scan(self.rows, columns))

    def sorted_with_running(self, **columns: WindowFunction) -> DataFrame:
        """Add window functions and sort by keys and order, using one range shuffle for both."""
        windowed = self._scan(self.rows.repartitionByRange(*self._partition), columns)
        return replace(
            self, rows=windowed.orderBy(*self._partition, *self.order)
        ).to_frame()

    def to_frame(self) -> DataFrame:
        """Return the DataFrame without the internal slicing columns."""
        return self.rows.drop("_slice", "_is_large")

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, "_slice", "_is_large") if self.is_sliced else self.keys

    @property
    def _order_value(self) -> str:
        # Use a struct even for one column, because min_by and max_by skip null ordering values.
        return f"struct({', '.join(self.order)})"

    def _sliced_like(self, sample_source: DataFrame, row_count: int) -> "OrderedGroups":
        spark = sample_source.sparkSession
        rows_per_slice = max(get_setting(spark, SLICE_ROWS), row_count // MAX_CUTS)
        if row_count <= rows_per_slice:
            return self

        # Hash collisions are harmless: the colliding groups just share slice boundaries.
        group_hash = f"xxhash64({', '.join(self.keys)})"
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        boundaries = f"filter(sort_array(collect_list(_at)), (_, i) -> pmod(i + 1, {stride}) = 0)"
        large_groups = (
            sample_source.select(
                *aliased_columns(_group=group_hash, _at=self._order_value)
            )
            .sample(stride / rows_per_slice, seed=0)
            .groupBy("_group")
            .agg(*aliased_columns(_cuts=boundaries))
            .where("size(_cuts) > 0")
            .toArrow()
        )
        if not large_groups.num_rows:
            return self

        df = (
            self.rows.select("*", *aliased_columns(_group=group_hash, _slice="0"))
            .join(broadcast(spark.createDataFrame(large_groups)), "_group", "left")
            .withColumn("_is_large", expr("_cuts IS NOT NULL"))
        )
        # Binary search for the number of boundaries at or before the row, one projection per step.
        max_boundaries = pc.max(pc.list_value_length(large_groups["_cuts"])).as_py()
        for step in (
            2**power for power in reversed(range(max_boundaries.bit_length()))
        ):
            boundary_reached = f"get(_cuts, _slice + {step - 1}) <= {self._order_value}"
            df = df.withColumn(
                "_slice", expr(f"_slice + IF({boundary_reached}, {step}, 0)")
            )
        return replace(self, rows=df.drop("_group", "_cuts"), is_sliced=True)

    def _scan(self, df: DataFrame, columns: dict[str, WindowFunction]) -> DataFrame:
        window = _build_window_spec(self._partition, self.order)
        within_slice_exprs = {
            f"_near_{name}": column.scan.format(value=column.value, window=window)
            for name, column in columns.items()
        }
        windowed = df.select("*", *aliased_columns(**within_slice_exprs))
        if self.is_sliced:
            join_condition = [
                expr(f"{key} <=> _of_{key}") for key in (*self.keys, "_slice")
            ]
            windowed = windowed.join(
                broadcast(self._carried(columns)), join_condition, "left"
            )
        result_exprs = (
            column.combine.format(
                value=column.value,
                near=f"_near_{name}",
                far=f"_far_{name}" if self.is_sliced else "NULL",
            )
            + f" AS {name}"
            for name, column in columns.items()
        )
        return windowed.selectExpr(*df.columns, *result_exprs)

    def _carried(self, columns: dict[str, WindowFunction]) -> DataFrame:
        """Compute the cross-slice window values for each slice of a large group."""
        summaries = {
            name: column.summary.format(value=column.value, order=self._order_value)
            for name, column in columns.items()
        }
        window = _build_window_spec(self.keys, ["_slice"])
        cross_slice_exprs = {
            f"_far_{name}": column.scan.format(value=name, window=window)
            for name, column in columns.items()
        }
        slice_keys = {f"_of_{key}": key for key in (*self.keys, "_slice")}
        return (
            self.rows.where("_is_large")
            .groupBy(*slice_keys.values())
            .agg(*aliased_columns(**summaries))
            .select(*aliased_columns(**slice_keys, **cross_slice_exprs))
        )


def _build_window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
