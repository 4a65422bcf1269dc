"""Pair each document with the next document's text, without a single-partition sort."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    expr,
    lead,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from jobtide.llm.tasks import broadcast_model, text_of
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.tally import ObservedMetrics

TASK_BYTES = 16 << 20

# Ranges vary in size, so each task gets several to reduce skew. Their lower bounds are broadcast.
_RANGES_PER_TASK = 16
_MAX_RANGES = 2_000_000

_BYTES_PER_ROW = 64


def with_next_text(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by id, wrapping around at the end.

    Ids are split into ranges by text size, so each task gets about ``task_bytes``. The first
    document of each range is replicated to the previous range, so the texts are shuffled only once.
    Null ids sort first, ties are broken by text, and null texts are treated as empty. Other columns
    are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    sort_key = coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("place")
    keyed_docs = docs.select("doc_id", sort_key, text_of("text").alias("text"))
    n_tasks, lower_bounds = _compute_range_bounds(keyed_docs, task_bytes)
    bounds_bc = broadcast_model(spark, lower_bounds)

    @arrow_udf("number long, is_first boolean")
    def assign_range(sort_keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(bounds_bc.value, sort_keys.to_numpy(), "right") - 1
        is_first = bounds_bc.value[range_ids] == sort_keys.to_numpy()
        return pa.StructArray.from_arrays([range_ids, is_first], ["number", "is_first"])

    range_window = Window.partitionBy("host").orderBy("is_guest", "place", "text")
    return (
        keyed_docs.withColumn("own", assign_range("place"))
        .withColumn("is_guest", explode_outer(expr("sequence(0, int(own.is_first))")))
        .withColumn("host", expr(f"pmod(own.number - is_guest, {len(lower_bounds)})"))
        .repartition(n_tasks, "host")
        .withColumn("next_text", lead("text").over(range_window))
        .where("is_guest = 0")
        .select("doc_id", "text", "next_text")
    )


def _compute_range_bounds(docs: DataFrame, task_bytes: int) -> tuple[int, np.ndarray]:
    """Return the task count and range lower bounds, sampled in proportion to row size."""
    spark = docs.sparkSession
    metrics = ObservedMetrics(size="sum(size)", first="min(place)")
    sizes = docs.select("place", (octet_length("text") + _BYTES_PER_ROW).alias("size"))
    with scratch_folder(spark, "sizes") as scratch_dir:
        sizes = materialize(metrics.of(sizes), scratch_dir)
        total_bytes = metrics["size"] or 1
        n_tasks = max(
            math.ceil(total_bytes / task_bytes), spark.sparkContext.defaultParallelism
        )
        range_bytes = math.ceil(
            total_bytes / min(n_tasks * _RANGES_PER_TASK, _MAX_RANGES)
        )
        sampled = sizes.where(pmod(xxhash64("place"), lit(range_bytes)) < col("size"))
        lower_bounds = sampled.select("place").distinct().toArrow()["place"].to_numpy()
    return n_tasks, np.union1d(lower_bounds, [metrics["first"] or 0])
