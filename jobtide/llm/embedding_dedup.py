"""Detect near-duplicate embeddings using learned binary codes and multi-index Hamming tables.

Identical vectors are deduplicated before indexing. The hash tables hold only ids and 64-bit
sketches, and embeddings are joined back only for entries with a neighbor within the Hamming radius.
Each candidate pair is reranked by exact cosine similarity in the first table where it collides.
Tasks return link counts and a spanning forest instead of the individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from jobtide.functions.expressions import aliased_columns
from jobtide.llm.binary_codes import BinaryCoder
from jobtide.llm.tasks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    broadcast_model,
)
from jobtide.llm.tiles import (
    BLOCK_ROWS,
    SpanningForest,
    iter_block_pairs,
    iter_row_pairs,
    assign_tiles,
    map_tiles,
)
from jobtide.operators.graphs import connected_components
from jobtide.operators.joins import salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

_IS_VALID_EMBEDDING = (
    "exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
_DIGEST = f"""IF({_IS_VALID_EMBEDDING},
    struct(xxhash64(embedding) AS low, xxhash64(size(embedding), embedding) AS high), NULL
)"""

_ROWS_PER_BATCH = 1_000

# Tiles with more rows than this are compared with matrix operations instead of pair by pair.
_LARGE_TILE_THRESHOLD = 64


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 4_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    Binary codes are fitted on at most ``sample_rows`` vectors to reach the target ``recall`` for
    pairs exactly at the threshold. Recall is higher for more similar pairs, and identical vectors
    are always found. Every row is indexed.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links.
    Vectors of different dimensions never link to each other. Duplicate rows link to each other and
    are all returned. A null id never labels a component and is never marked ``kept``. Other columns
    are ignored, and empty input gives empty output.
    """
    with scratch_folder(vectors.sparkSession, "vectors") as scratch_dir:
        hashed = vectors.select("vec_id", "embedding", *aliased_columns(digest=_DIGEST))
        # The generated ids are nondeterministic, but safe to use as join keys once written.
        unique_vectors = materialize(
            hashed.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *aliased_columns(
                    first="min(vec_id)", copies="count(*)", embedding="first(embedding)"
                )
            )
            .withColumn("member", monotonically_increasing_id()),
            scratch_dir,
        )
        index = materialize(
            _encode_vectors(unique_vectors, threshold, recall, sample_rows), scratch_dir
        )
        links = materialize(
            _find_links(index, threshold, block_rows, scratch_dir), scratch_dir
        )

        components = connected_components(
            links.select("member", "root"), scratch_dir
        ).toDF("member", "root")
        components = materialize(
            components.join(unique_vectors.select("member", "first"), "member"),
            scratch_dir,
        )
        min_ids = components.groupBy("root").agg(
            *aliased_columns(smallest="min(first)")
        )
        labels = (
            unique_vectors.join(
                salted_join(components.drop("first"), min_ids, "root"), "member", "left"
            )
            .join(
                links.groupBy("member").agg(*aliased_columns(links="sum(links)")),
                "member",
                "left",
            )
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(smallest, first) AS component_id",
            )
        )
        return materialize(
            salted_join(
                materialize(hashed.drop("embedding"), scratch_dir), labels, "digest"
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            )
            .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
        )


def exact_link_counts(
    vectors: DataFrame,
    queries: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 4_000,
) -> DataFrame:
    """Return ``vec_id`` and the exact link count ``n_exact`` for each query.

    This is a brute-force baseline for measuring recall. ``queries`` must be a subset of ``vectors``
    with unique ids. About ``block_rows`` queries at a time are broadcast and compared with all
    vectors.
    """
    spark = vectors.sparkSession
    queries = materialize(
        queries.select("vec_id", "embedding").where(_IS_VALID_EMBEDDING)
    )
    corpus = vectors.select("embedding").where(_IS_VALID_EMBEDDING)
    num_blocks = -(-queries.count() // block_rows)
    # Start at -1 to exclude each query's self-match.
    counts = queries.selectExpr("vec_id", "-1L AS n_exact")
    for block in range(num_blocks):
        broadcast_queries = broadcast_model(
            spark,
            queries.where(f"pmod(hash(vec_id), {num_blocks}) = {block}").toArrow(),
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, query_vecs = (
                column.combine_chunks() for column in broadcast_queries.value.columns
            )
            link_counts = np.zeros(len(ids), np.int64)
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    corpus_vecs = batch["embedding"][start : start + _ROWS_PER_BATCH]
                    dim = _embedding_dimensions(corpus_vecs).max()
                    is_near = (
                        _to_unit_vectors(query_vecs, dim)
                        @ _to_unit_vectors(corpus_vecs, dim).T
                        >= threshold
                    )
                    link_counts += (
                        is_near
                        & (
                            _embedding_dimensions(query_vecs)[:, None]
                            == _embedding_dimensions(corpus_vecs)
                        )
                    ).sum(axis=1)
            yield pa.record_batch({"vec_id": ids, "n_exact": link_counts})

        counts = counts.union(
            materialize(corpus.mapInArrow(count_links, counts.schema.toNullable()))
        )
        broadcast_queries.unpersist()
    return counts.groupBy("vec_id").agg(*aliased_columns(n_exact="sum(n_exact)"))


def _embedding_dimensions(embeddings: pa.Array) -> np.ndarray:
    return pc.list_value_length(embeddings).to_numpy()


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Return unit vectors of ``dim`` doubles, zero-padding short inputs and wrapping long ones."""
    values = embeddings.flatten().to_numpy().astype(float)
    if (_embedding_dimensions(embeddings) != dim).any():
        offsets = lengths_to_offsets(_embedding_dimensions(embeddings))
        rows = offsets_to_segment_ids(offsets)
        flat_indices = rows * dim + (np.arange(len(rows)) - offsets[rows]) % dim
        values = np.bincount(flat_indices, values, len(embeddings) * dim)
    values = values.reshape(-1, dim)
    # Rescale first so that squaring very large or small components cannot overflow or underflow.
    values = values / np.abs(values).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return values / np.linalg.norm(values, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _encode_vectors(
    unique_vectors: DataFrame, threshold: float, recall: float, sample_rows: int
) -> DataFrame:
    """Encode each distinct vector, adding its ``sketch``, table ``keys`` and Hamming ``radius``."""
    num_vectors = unique_vectors.count()
    sample_df = unique_vectors.where(
        f"pmod(digest.low, {max(num_vectors, 1)}) < {2 * sample_rows}"
    )
    sample = (
        sample_df.orderBy("digest.high")
        .select("embedding")
        .limit(sample_rows)
        .toArrow()
    )
    sample = sample["embedding"].combine_chunks()
    dim = np.bincount(_embedding_dimensions(sample)).argmax() if num_vectors else 1
    unit_vectors = _to_unit_vectors(sample, dim) if num_vectors else np.ones((1, 1))
    broadcast_coder = broadcast_model(
        unique_vectors.sparkSession,
        BinaryCoder.fit(unit_vectors, num_vectors, threshold, recall),
    )

    @arrow_udf("sketch long, keys array<long>, radius long")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        coder = broadcast_coder.value
        starts = range(0, len(embeddings), _ROWS_PER_BATCH)
        chunks = [
            coder.encode(
                _to_unit_vectors(embeddings[start : start + _ROWS_PER_BATCH], dim)
            )
            for start in starts
        ]
        sketches, keys = map(np.concatenate, zip(*chunks))
        keys = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * coder.tables, keys.ravel()
        )
        radius = np.full(len(keys), coder.radius)
        return pa.StructArray.from_arrays(
            [sketches, keys, radius], ["sketch", "keys", "radius"]
        )

    encoded = unique_vectors.withColumn("code", encode_embeddings("embedding"))
    return encoded.select("member", "copies", "embedding", "code.*")


def _pairs_within_radius(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sketch = batch["sketch"].to_numpy().view(np.uint64)
    radius = batch["radius"][0].as_py()
    for left, right in iter_row_pairs(batch, _LARGE_TILE_THRESHOLD):
        is_near = np.bitwise_count(sketch[left] ^ sketch[right]) <= radius
        yield left[is_near], right[is_near]


def _blocks_within_radius(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    sketch = batch["sketch"].to_numpy().view(np.uint64)
    radius = batch["radius"][0].as_py()
    for left, right, pair_mask in iter_block_pairs(batch, _LARGE_TILE_THRESHOLD):
        if pair_mask.any():
            yield left, right, pair_mask & (
                np.bitwise_count(sketch[left, None] ^ sketch[right]) <= radius
            )


def _drop_seen_pairs(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray, earlier_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop pairs that already collided in an earlier table. Dense blocks shrink quickly."""
    for keys in earlier_keys.T:
        if not pair_mask.size:
            break
        pair_mask = pair_mask & (keys[left, None] != keys[right])
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        left = left[rows]
        right = right[columns]
        pair_mask = pair_mask[rows].compress(columns, axis=1)
    return left, right, pair_mask


def _find_links(
    index: DataFrame, threshold: float, block_rows: int, scratch_dir: Folder
) -> DataFrame:
    """Return partial ``links`` counts per ``member``, each with its spanning forest ``root``."""

    def find_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_neighbor = np.zeros(len(batch), bool)
        for left, right in _pairs_within_radius(batch):
            has_neighbor[left] = has_neighbor[right] = True
        for left_block, right_block, is_near in _blocks_within_radius(batch):
            has_neighbor[left_block[is_near.any(axis=1)]] = has_neighbor[
                right_block[is_near.any(axis=0)]
            ] = True
        return batch.select(["member", "table", "tile", "side"]).filter(has_neighbor)

    def rerank(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = batch["table"].to_numpy()
        copies = batch["copies"].to_numpy()
        keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)
        dims = _embedding_dimensions(batch["embedding"])
        unit_vectors = _to_unit_vectors(batch["embedding"], dims.max())
        forest = SpanningForest(batch)
        link_counts = np.zeros(len(batch), np.int64)
        for left, right in _pairs_within_radius(batch):
            first_collision = (keys[left] == keys[right]).argmax(axis=1)
            pair_mask = (first_collision == table[left]) & (dims[left] == dims[right])
            left, right = left[pair_mask], right[pair_mask]
            is_link = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            left, right = left[is_link], right[is_link]
            link_counts[left] += copies[right]
            link_counts[right] += copies[left]
            forest.link(left, right)
        for left_block, right_block, is_near in _blocks_within_radius(batch):
            left_block, right_block, pair_mask = _drop_seen_pairs(
                left_block, right_block, is_near, keys[:, : table[left_block[0]]]
            )
            if pair_mask.any():
                pair_mask &= dims[left_block, None] == dims[right_block]
                is_link = pair_mask & (
                    unit_vectors[left_block] @ unit_vectors[right_block].T >= threshold
                )
                link_counts[left_block] += is_link @ copies[right_block]
                link_counts[right_block] += copies[left_block] @ is_link
                forest.link_matrix(left_block, right_block, is_link)
        totals = np.bincount(forest.member_of_row, link_counts).astype(np.int64)
        result = pa.record_batch(
            {"member": forest.members, "root": forest.roots, "links": totals}
        )
        return result.filter(totals > 0)

    entries = index.select(
        "member", "sketch", "radius", posexplode("keys").alias("table", "key")
    )
    entries = entries.withColumn("bucket", xxhash64("table", "key")).drop("key")
    tiles = assign_tiles(entries, scratch_dir, block_rows)
    candidates = map_tiles(
        tiles, find_candidates, "member long, table int, tile long, side tinyint"
    )
    return map_tiles(
        candidates.join(index, "member"), rerank, "member long, root long, links long"
    )
