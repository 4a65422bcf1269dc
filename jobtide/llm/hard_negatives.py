"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Both searches are exact and use the trees in :mod:`~.range_tree`. For negatives, the root is built
over the whole table. Its subtrees partition the rows, and each anchor is routed only to subtrees
that may overlap its score range. For positives, rows are partitioned by label. In both cases,
partitions are split into bounded blocks, and each task builds the rest of the tree over its block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from jobtide.functions.expressions import aliased_columns
from jobtide.llm.range_tree import (
    RangeTree,
    Split,
    RangeQueries,
    pairwise_distances,
    lift_to_unit_sphere,
    sample_farthest_points,
)
from jobtide.llm.tasks import broadcast_model
from jobtide.operators.joins import cogroup_by_tile
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

_ROOT_FAN_OUT = 32
_ROOT_SAMPLE_ROWS = 2_000
_WINDOWS_PER_BATCH = 2_048

# Up to this norm, neither the inner product of two vectors nor its negation overflows 64 bits.
_MAX_VECTOR_NORM = 2**31
_MAX_SCORE = 2**63 - 2


@dataclass(frozen=True)
class MiningConfig:
    """Top-k limits, and the score range for negatives as a percentage of the positive's score.

    Scores are inner products after quantising each component ``x`` to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: int = 256


def find_hard_negatives(
    embeddings_df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find each anchor's top positives and, for each of them, the top negatives in its score range.

    ``embeddings_df`` has an integer ``vec_id``, a ``label`` and an ``embedding``, and ``is_anchor``
    is a predicate on its rows. Positives share the anchor's label; negatives do not. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Candidates are ranked by descending score, then ascending id.

    A row is dropped if its id, label or embedding is null, if a component is null or not finite, or
    if its norm is so large that a score could overflow 64 bits. Shorter embeddings are zero-padded.
    Rows are deduplicated by id, keeping the minimum by label and embedding. Other columns are
    ignored, and empty input gives empty output. Each task holds one block in memory, padded to the
    block's largest embedding dimension.
    """
    with scratch_folder(embeddings_df.sparkSession, "negatives") as scratch_dir:
        vectors_df = materialize(
            _quantise_vectors(embeddings_df, is_anchor, config.scale), scratch_dir
        )
        anchors_df = vectors_df.where("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )
        queries_df = (
            _find_positives(anchors_df, vectors_df, config.positives, scratch_dir)
            .select("*", *aliased_columns(**_score_bounds(config)))
            .where("low <= high")
            .join(anchors_df, "anchor_id")
        )
        return materialize(
            _find_negatives(
                materialize(queries_df, scratch_dir),
                vectors_df,
                config.negatives,
                scratch_dir,
            )
        )


def _quantise_vectors(
    embeddings_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled_expr = f"{scale} * double(x)"
    component_expr = (
        f"IF(abs({scaled_expr}) < {_MAX_VECTOR_NORM}, floor({scaled_expr}), NULL)"
    )
    vector_expr = f"transform(embedding, x -> {component_expr})"
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return (
        embeddings_df.select(
            col("vec_id").cast("long"),
            "label",
            *aliased_columns(vector=vector_expr),
            is_anchor.alias("asks"),
        )
        .where("vec_id IS NOT NULL AND label IS NOT NULL")
        .select("*", *aliased_columns(norm=norm_expr))
        .groupBy("vec_id")
        .agg(
            *aliased_columns(
                own=f"min(struct(label, vector, norm)) FILTER (WHERE norm <= {_MAX_VECTOR_NORM})",
                is_anchor="bool_or(asks)",
            )
        )
        .where("own IS NOT NULL")
        .select("vec_id", "is_anchor", "own.*")
    )


def _score_bounds(config: MiningConfig) -> dict[str, str]:
    def build_bound_expr(rounding_fn: str, percent: int) -> str:
        unclamped_expr = f"{rounding_fn}(CAST(positive_score AS DECIMAL(19, 0)) * {percent} * 0.01BD)"
        return f"bigint(least(greatest({unclamped_expr}, {-_MAX_SCORE}), {_MAX_SCORE}))"

    return {
        "low": build_bound_expr("ceil", config.lowest_percent),
        "high": build_bound_expr("floor", config.highest_percent),
    }


def _find_positives(
    anchors_df: DataFrame, vectors_df: DataFrame, k: int, scratch_dir: Folder
) -> DataFrame:
    queries_df = anchors_df.select(
        "*",
        *aliased_columns(
            cell="label", tag="anchor_id", low=f"{-_MAX_SCORE}L", high=f"{_MAX_SCORE}L"
        ),
    )
    candidates_df = vectors_df.select("*", *aliased_columns(cell="label", tag="vec_id"))
    return _top_k_per_window(
        queries_df, candidates_df, ["anchor_id"], k, scratch_dir
    ).selectExpr("anchor_id", "vec_id AS positive_id", "score AS positive_score")


def _find_negatives(
    queries_df: DataFrame, vectors_df: DataFrame, k: int, scratch_dir: Folder
) -> DataFrame:
    radius = max(vectors_df.agg(F.max("norm")).first()[0] or 0, 1.0)
    root, assigned_df = _split_root(vectors_df, radius, scratch_dir)
    root_broadcast = broadcast_model(vectors_df.sparkSession, root)

    @arrow_udf("array<long>")
    def find_candidate_subtrees(
        vectors: pa.Array, low: pa.Array, high: pa.Array
    ) -> pa.Array:
        queries = RangeQueries(
            _to_padded_matrix(vectors), low.to_numpy(), high.to_numpy(), radius
        )
        query_idx, subtree_idx = np.nonzero(root_broadcast.value.reaches(queries))
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(low) + 1)), subtree_idx
        )

    routed_df = queries_df.withColumn(
        "cells", find_candidate_subtrees("vector", "low", "high")
    )
    routed_df = materialize(routed_df, scratch_dir).selectExpr(
        "*", "label AS tag", "explode(cells) AS cell"
    )
    key_cols = ["anchor_id", "positive_id", "positive_score"]
    return _top_k_per_window(
        routed_df, assigned_df.selectExpr("*", "label AS tag"), key_cols, k, scratch_dir
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _split_root(
    vectors_df: DataFrame, radius: float, scratch_dir: Folder
) -> tuple[Split, DataFrame]:
    """Build the root split and assign each row to the ``cell`` of its nearest split point.

    Split points come from a bounded sample, but their distance ranges are computed over all rows.
    """
    sample = (
        vectors_df.orderBy(xxhash64("vec_id"))
        .limit(_ROOT_SAMPLE_ROWS)
        .select("vector")
        .toArrow()
    )
    sample_matrix = (
        _to_padded_matrix(sample["vector"]) if len(sample) else np.zeros((1, 0))
    )
    split_points = sample_farthest_points(
        lift_to_unit_sphere(sample_matrix, radius), _ROOT_FAN_OUT
    )

    @arrow_udf("array<double>")
    def compute_split_distances(vectors: pa.Array) -> pa.Array:
        distances = pairwise_distances(
            lift_to_unit_sphere(_to_padded_matrix(vectors), radius), split_points
        )
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * len(split_points), distances.ravel()
        )

    assigned_df = materialize(
        vectors_df.select(
            "vec_id", "label", "vector", compute_split_distances("vector").alias("away")
        ).select(
            "*", *aliased_columns(cell="array_position(away, array_min(away)) - 1")
        ),
        scratch_dir,
    )
    ranges_df = (
        assigned_df.selectExpr("cell", "posexplode(away) AS (point, distance)")
        .groupBy("point", "cell")
        .agg(F.min("distance"), F.max("distance"))
    )
    min_distances, max_distances = np.zeros((2, len(split_points), len(split_points)))
    for point, cell, min_distance, max_distance in ranges_df.collect():
        min_distances[point, cell], max_distances[point, cell] = (
            min_distance,
            max_distance,
        )
    return Split(split_points, min_distances, max_distances), assigned_df


def _top_k_per_window(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    key_cols: list[str],
    k: int,
    scratch_dir: Folder,
) -> DataFrame:
    """Return each query's ``key_cols`` with the top ``k`` candidates in its score range.

    Only candidates with the same ``cell`` as the query and a different ``tag`` are considered.
    """

    def search_block(
        query_table: pa.Table, block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        block = block.sort_by("vec_id")
        tree = RangeTree(_to_padded_matrix(block["vector"]))
        tags = block["tag"].unique()
        row_tags = pc.index_in(block["tag"], tags).to_numpy()
        for batch in query_table.combine_chunks().to_batches(_WINDOWS_PER_BATCH):
            bounds = (batch[name].to_numpy() for name in ("low", "high"))
            excluded_tags = pc.index_in(batch["tag"], tags).fill_null(-1).to_numpy()
            queries = RangeQueries(
                _to_padded_matrix(batch["vector"]), *bounds, tree.radius
            )
            query_idx, row_idx, scores = tree.best(queries, k, row_tags, excluded_tags)
            columns = [
                *batch.select(key_cols).take(query_idx),
                block["vec_id"].to_numpy()[row_idx],
                scores,
            ]
            yield pa.record_batch(columns, schema)

    def search_tile(query_table: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_block(query_table, block) if len(block) else [], schema
        )

    schema = pa.schema(dict.fromkeys([*key_cols, "vec_id", "score"], pa.int64()))
    tiles = cogroup_by_tile(
        queries_df.select(*key_cols, "cell", "tag", "vector", "low", "high"),
        candidates_df.select("vec_id", "cell", "tag", "vector"),
        ["cell"],
        scratch_dir,
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY score DESC, vec_id)"
    matches_df = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in schema.names)
    )
    return matches_df.select("*", *aliased_columns(rank=rank_expr)).where(
        f"rank <= {k}"
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
