"""Approximate nearest neighbour search with an IVF index: queries probe only their nearest cells.

For ``n`` ads, about ``sqrt(n)`` are sampled by hash as initial centroids (``leaders``), and each ad
is assigned to the cell of its nearest centroid. K-means iterations over all ads then refine the
centroids. They are the only vectors broadcast; once they reach the broadcast size limit, the number
of cells is capped and the cells grow instead.

The number of cells to probe is calibrated at build time. The stored index is sorted by cell, so a
search reads only the probed cells and never compares a query with every ad. An incremental refresh
assigns only new and changed vectors, then recalibrates the probe count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    desc,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from jobtide.functions.expressions import aliased_columns
from jobtide.functions.vectors import is_valid_vector, normalize_vectors
from jobtide.operators.changes import KeySet, get_changed_ad_ids
from jobtide.operators.retrieval import (
    DEFAULT_RETRIEVAL_CONFIG,
    RetrievalConfig,
    rank_evidence,
    score_against_all,
    score_in_cells,
)
from jobtide.session import BROADCAST_BYTES, get_setting
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, Transaction

INDEX_CENTROIDS = "index_leaders"
INDEXED_ADS = "indexed_ads"

TARGET_RECALL = 0.97
NUM_CALIBRATION_QUERIES = 200

_PROBES_KEY = "index probes"
_CHANGES_UNTIL_REBUILD_KEY = "index changes before a rebuild"

_VECTOR_VERSION = ("source_job_id", "xxhash64(embedding) AS digest")

_SIMILARITY_BATCH_SIZE = 1 << 18

# Always allow this many centroids, regardless of the broadcast size limit.
_MIN_CENTROIDS = 16

# A calibration query is an ad's unit vector plus noise of about this magnitude.
_CALIBRATION_NOISE = 0.5


@dataclass(frozen=True)
class ClusteredAds:
    """Valid ad vectors with their ``cell`` assignments, reusable across query batches.

    Only vectors of the most common dimension are clustered. The rest share one cell, which is
    searched exhaustively.
    """

    leaders: Broadcast
    ads: DataFrame
    probes: int

    @classmethod
    def build(
        cls,
        ads: DataFrame,
        kmeans_iterations: int = 2,
        target_recall: float = TARGET_RECALL,
        trial_questions: int = NUM_CALIBRATION_QUERIES,
    ) -> "ClusteredAds":
        """Train the centroids, assign each ad to a cell and calibrate the probe count.

        The probe count is chosen to reach ``target_recall`` relative to an exact search, measured
        on ``trial_questions`` calibration queries.
        """
        spark = ads.sparkSession
        with scratch_folder(spark, "index") as scratch:
            ads = materialize(ads.select("source_job_id", "embedding"), scratch)
            dim_counts = ads.groupBy(*aliased_columns(length="size(embedding)")).count()
            dim, ad_count = dim_counts.orderBy(desc("count"), "length").first() or (
                0,
                0,
            )
            if not ad_count:
                empty_ads = materialize(ads.selectExpr("*", "0L AS cell"))
                return cls(spark.sparkContext.broadcast(np.empty((0, 0))), empty_ads, 1)
            clustered_ads = ads.where(size("embedding") == dim)
            max_centroids = max(
                get_setting(spark, BROADCAST_BYTES) // (8 * dim), _MIN_CENTROIDS
            )
            initial_centroids = _sample_unit_vectors(
                clustered_ads,
                min(math.isqrt(ad_count), max_centroids),
                ad_count,
                seed=0,
            )
            centroids = spark.sparkContext.broadcast(initial_centroids)
            for _ in range(kmeans_iterations):
                centroids = spark.sparkContext.broadcast(
                    _compute_centroids(centroids, clustered_ads)
                )
            query_vectors = _sample_unit_vectors(
                clustered_ads, trial_questions, ad_count, seed=1
            )
            assigned_ads = materialize(_assign_cells(ads, centroids))
        return cls(
            centroids,
            assigned_ads,
            _estimate_probe_count(
                centroids.value, assigned_ads, query_vectors, target_recall
            ),
        )

    @classmethod
    def refresh(
        cls,
        ads: DataFrame,
        tables: Transaction,
        target_recall: float = TARGET_RECALL,
        trial_questions: int = NUM_CALIBRATION_QUERIES,
    ) -> int:
        """Sync the stored index with ``ads`` and return the number added, updated or deleted.

        Unchanged ads keep their cells. The index is rebuilt once cumulative changes exceed the ad
        count at the last build, so the amortised cost of rebuilding is no more than that of the
        changes themselves.
        """

        def rebuild() -> int:
            index = cls.build(
                ads, target_recall=target_recall, trial_questions=trial_questions
            )
            index.save(tables)
            return tables.rows_written(INDEXED_ADS)

        if _CHANGES_UNTIL_REBUILD_KEY not in tables.position:
            return rebuild()
        stored_index, ads = cls.load(tables), ads.select("source_job_id", "embedding")
        with scratch_folder(tables.spark, "index") as scratch:
            changed_ids = KeySet(
                get_changed_ad_ids(ads, stored_index.ads, _VECTOR_VERSION), scratch
            )
            tables.position[_CHANGES_UNTIL_REBUILD_KEY] -= changed_ids.count
            if tables.position[_CHANGES_UNTIL_REBUILD_KEY] < 0:
                rebuild()
            elif changed_ids.count:
                assigned_ads = _assign_cells(
                    changed_ids.only(ads), stored_index.leaders
                )
                changed_ids.replace(
                    tables, INDEXED_ADS, assigned_ads.sortWithinPartitions("cell")
                )
                centroids = stored_index.leaders.value
                indexed_ads = tables.read(INDEXED_ADS)
                clustered_ads = indexed_ads.where(
                    size("embedding") == centroids.shape[1]
                )
                if ad_count := clustered_ads.count():
                    query_vectors = _sample_unit_vectors(
                        clustered_ads, trial_questions, ad_count, seed=1
                    )
                    num_probes = _estimate_probe_count(
                        centroids, indexed_ads, query_vectors, target_recall
                    )
                    tables.position[_PROBES_KEY] = num_probes
        return changed_ids.count

    @classmethod
    def load(cls, tables: Snapshot) -> "ClusteredAds":
        """Load the index written by :meth:`save`. Only the centroids are read eagerly."""
        stored_centroids = (
            tables.read(INDEX_CENTROIDS).toArrow().sort_by("cell")["leader"]
        )
        centroids = (
            np.stack(stored_centroids.to_numpy())
            if len(stored_centroids)
            else np.empty((0, 0))
        )
        broadcast_centroids = tables.spark.sparkContext.broadcast(centroids)
        return cls(
            broadcast_centroids, tables.read(INDEXED_ADS), tables.position[_PROBES_KEY]
        )

    def save(self, tables: Transaction) -> None:
        """Atomically overwrite the stored centroids and indexed ads."""
        vectors = pa.array(list(self.leaders.value), pa.list_(pa.float64()))
        centroids = pa.table({"cell": np.arange(len(vectors)), "leader": vectors})
        tables.replace(INDEX_CENTROIDS, tables.spark.createDataFrame(centroids))
        sort_columns = ("cell", "source_job_id")
        tables.replace(
            INDEXED_ADS,
            self.ads.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            ),
        )
        tables.position[_PROBES_KEY] = self.probes
        tables.position[_CHANGES_UNTIL_REBUILD_KEY] = tables.rows_written(INDEXED_ADS)

    def search(
        self, questions: DataFrame, config: RetrievalConfig = DEFAULT_RETRIEVAL_CONFIG
    ) -> DataFrame:
        """Return the approximate top-ranked ads for each question, with exact similarity scores.

        Question filters are ignored. The result does not depend on partitioning.
        """
        centroids, num_probes = self.leaders, self.probes

        @arrow_udf("array<long>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            blocks = _iter_similarity_blocks(
                normalize_vectors(vectors), centroids.value
            )
            cells = np.concatenate(
                [(-b).argpartition(num_probes - 1)[:, :num_probes] for b in blocks]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(cells) + 1) * num_probes, cells.ravel()
            )

        valid_questions = questions.where(is_valid_vector("embedding")).select(
            "question_id", "embedding"
        )
        is_clustered = size("embedding") == centroids.value.shape[1]
        cells = find_nearest_cells.asNondeterministic()("embedding")
        fallback_questions = valid_questions.where(~is_clustered).selectExpr(
            "*", "array(0L)"
        )
        questions_with_cells = materialize(
            valid_questions.where(is_clustered)
            .withColumn("cells", cells)
            .union(fallback_questions)
        )
        evidence = rank_evidence(
            score_in_cells(questions_with_cells, self.ads, config), config
        )
        return evidence.select(
            "question_id", "source_job_id", "evidence_rank", "similarity"
        )


class _TwoLevelQuantiser:
    """Groups centroids into coarse clusters so that each ad is compared with only a subset."""

    def __init__(self, centroids: np.ndarray):
        self._leaders = centroids
        group_ids = _find_nearest_centroids(
            centroids, centroids[:: math.isqrt(len(centroids))]
        )
        self._members = [
            np.flatnonzero(group_ids == group_id) for group_id in np.unique(group_ids)
        ]
        sums = np.array([centroids[members].sum(axis=0) for members in self._members])
        self._centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's nearest centroid index, searching only its nearest groups."""
        groups_to_probe = min(2 * math.isqrt(len(self._centres)), len(self._centres))
        group_scores = np.concatenate(
            list(_iter_similarity_blocks(unit_vectors, self._centres))
        )
        is_probed = (
            group_scores
            >= np.partition(group_scores, -groups_to_probe)[:, [-groups_to_probe]]
        )
        cells = np.zeros(len(unit_vectors), np.int64)
        best_similarity = np.full(len(unit_vectors), -np.inf)
        for members, rows in zip(self._members, map(np.flatnonzero, is_probed.T)):
            nearest = members[
                _find_nearest_centroids(unit_vectors[rows], self._leaders[members])
            ]
            similarity = (unit_vectors[rows] * self._leaders[nearest]).sum(axis=1)
            is_better = similarity > best_similarity[rows]
            cells[rows[is_better]], best_similarity[rows[is_better]] = (
                nearest[is_better],
                similarity[is_better],
            )
        return cells


def _assign_cells(ads: DataFrame, centroids: Broadcast) -> DataFrame:
    """Add each ad's nearest ``cell``, or cell 0 if its dimension differs from the centroids'."""

    @arrow_udf("long")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _TwoLevelQuantiser(centroids.value).cells(normalize_vectors(vectors))
        )

    is_clustered = size("embedding") == centroids.value.shape[1]
    # Mark the UDF nondeterministic so the optimizer cannot push it below the dimension filter.
    clustered_ads = ads.where(is_clustered).withColumn(
        "cell", find_nearest_cell.asNondeterministic()("embedding")
    )
    return clustered_ads.union(ads.where(~is_clustered).withColumn("cell", lit(0)))


def _sample_unit_vectors(
    ads: DataFrame, sample_size: int, ad_count: int, seed: int
) -> np.ndarray:
    """Return the distinct unit vectors of the ``sample_size`` ads with the lowest hashes."""
    hash_fraction = (
        shiftrightunsigned(xxhash64("source_job_id", lit(seed)), 1) / 2.0**63
    )
    sample = (
        ads.where(hash_fraction * ad_count < 2 * sample_size + 50)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )
    return np.unique(
        normalize_vectors(sample.select("embedding").toArrow()["embedding"]), axis=0
    )


def _estimate_probe_count(
    centroids: np.ndarray,
    ads: DataFrame,
    query_vectors: np.ndarray,
    target_recall: float,
) -> int:
    """Estimate how many of a query's nearest cells must be probed to reach ``target_recall``."""
    noise = np.random.default_rng(0).normal(size=query_vectors.shape) / math.sqrt(
        query_vectors.shape[1]
    )
    query_vectors = query_vectors + _CALIBRATION_NOISE * noise
    questions = pa.table(
        {"question_id": np.arange(len(query_vectors)), "embedding": list(query_vectors)}
    )
    scored = score_against_all(
        ads.sparkSession.createDataFrame(questions), ads, DEFAULT_RETRIEVAL_CONFIG
    )
    # Safe to broadcast: there are only a few rows per calibration query.
    evidence = broadcast(rank_evidence(scored, DEFAULT_RETRIEVAL_CONFIG))
    evidence_cells = (
        ads.join(evidence, "source_job_id")
        .groupBy("question_id")
        .agg(collect_list("cell"))
    )
    cell_ranks = []
    for question_id, cells in evidence_cells.collect():
        similarities = centroids @ query_vectors[question_id]
        cell_ranks += [
            np.count_nonzero(similarities >= similarities[cell]) for cell in cells
        ]
    num_probes = (
        int(np.quantile(cell_ranks, target_recall, method="higher"))
        if cell_ranks
        else 0
    )
    return max(num_probes, math.isqrt(len(centroids)) // 2, 1)


def _iter_similarity_blocks(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the vector-to-centroid similarity matrix in row blocks, always at least one."""
    block_size = _SIMILARITY_BATCH_SIZE // len(centroids) + 1
    for start in range(0, max(len(unit_vectors), 1), block_size):
        # Casting to float32 hides rounding differences between matrix products of different shapes.
        yield (unit_vectors[start : start + block_size] @ centroids.T).astype(
            np.float32
        )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            block.argmax(axis=1)
            for block in _iter_similarity_blocks(unit_vectors, centroids)
        ]
    )


def _compute_centroids(centroids: Broadcast, ads: DataFrame) -> np.ndarray:
    """Compute each cell's normalised mean. Integer sums keep it independent of partitioning."""

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = _TwoLevelQuantiser(centroids.value)
        sums = np.zeros(centroids.value.shape, np.int64)
        for batch in batches:
            unit_vectors = normalize_vectors(batch["embedding"])
            np.add.at(
                sums,
                quantiser.cells(unit_vectors),
                (unit_vectors * 2**16).astype(np.int64),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = ads.select("embedding").mapInArrow(
        sum_by_cell, "place long, part long"
    )
    flat_indices, totals = partial_sums.groupBy("place").sum("part").toArrow().columns
    new_centroids = centroids.value.copy()
    new_centroids.flat[flat_indices.to_numpy()] += totals.to_numpy()
    return new_centroids / np.linalg.norm(new_centroids, axis=1, keepdims=True)
