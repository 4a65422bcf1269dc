"""Retrieve the top-k open ads for each question by cosine similarity of precomputed embeddings.

Similarities are computed by matrix multiplication within tiles of bounded size, and only each
question's top-k pairs per tile are emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from jobtide.functions.expressions import aliased_columns
from jobtide.functions.vectors import dot, is_valid_vector, norm, normalize_vectors
from jobtide.operators.fusion import SCORE_COLUMNS, fuse_rankings
from jobtide.operators.joins import fits_broadcast, cogroup_by_tile, lookup
from jobtide.operators.search import has_filter
from jobtide.operators.staging import IS_OPEN
from jobtide.operators.word_index import WordIndex
from jobtide.sources.files import Folder

_SIMILARITY_BATCH_SIZE = 1 << 18
_UNLIMITED_K = 2**31 - 1

_SCORED_SCHEMA = pa.schema(
    {
        "question_id": pa.int64(),
        "source_job_id": pa.string(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class RetrievalConfig:
    """Limits each question's evidence to the top ``k`` ads scoring at least ``min_similarity``."""

    k: int = 5
    min_similarity: float = 0.5


DEFAULT_RETRIEVAL_CONFIG = RetrievalConfig()


def get_open_ad_vectors(vectors: DataFrame, current_ads: DataFrame) -> DataFrame:
    """Return the valid embeddings of open ads."""
    open_ads = current_ads.where(IS_OPEN).select("source_job_id")
    return vectors.where(is_valid_vector("embedding")).join(
        open_ads, "source_job_id", "left_semi"
    )


def retrieve_evidence(
    questions: DataFrame,
    ads: DataFrame,
    matches: DataFrame,
    config: RetrievalConfig = DEFAULT_RETRIEVAL_CONFIG,
) -> DataFrame:
    """Return each question's exact top-k ads, or a single row with rank 0 if none qualify.

    Questions with filters are scored only against their ``matches``, and the rest against all
    ``ads``. Note that ``ads`` is read twice.
    """
    evidence = rank_evidence(
        _compute_similarities(questions, ads, matches, config), config
    )
    return _join_evidence_to_questions(questions, evidence, "similarity")


def retrieve_hybrid_evidence(
    questions: DataFrame,
    ads: DataFrame,
    index: WordIndex,
    matches: DataFrame,
    config: RetrievalConfig = DEFAULT_RETRIEVAL_CONFIG,
    scratch: Folder | None = None,
) -> DataFrame:
    """Like :func:`retrieve_evidence`, but fuse the lexical and semantic rankings.

    This rewards keyword matches and also covers questions and ads without a valid embedding.
    """
    similarities = _compute_similarities(
        questions, ads, matches, replace(config, k=_UNLIMITED_K)
    )
    similarities = similarities.where(col("similarity") >= config.min_similarity)
    evidence = fuse_rankings(
        index.score(questions, matches, scratch=scratch),
        similarities,
        config.k,
        scratch,
    )
    return _join_evidence_to_questions(
        questions, evidence, *SCORE_COLUMNS, "fused_score"
    )


def _compute_similarities(
    questions: DataFrame, ads: DataFrame, matches: DataFrame, config: RetrievalConfig
) -> DataFrame:
    """Return scored question-ad pairs that form a superset of the final evidence."""
    valid_questions = questions.where(is_valid_vector("embedding"))
    unfiltered = score_against_all(
        valid_questions.where(f"NOT {has_filter(questions)}"), ads, config
    )
    queries = valid_questions.select(
        "question_id", *aliased_columns(asked="embedding", asked_norm=norm("embedding"))
    )
    filtered = (
        matches.select("question_id", "source_job_id")
        .join(
            ads.select("*", *aliased_columns(ad_norm=norm("embedding"))),
            "source_job_id",
        )
        .transform(lookup, queries, "question_id")
        .select(
            "question_id",
            "source_job_id",
            *aliased_columns(
                similarity=f"{dot('asked', 'embedding')} / (asked_norm * ad_norm)"
            ),
        )
    )
    return unfiltered.union(filtered)


def _join_evidence_to_questions(
    questions: DataFrame, evidence: DataFrame, *score_columns: str
) -> DataFrame:
    return (
        questions.select("question_id")
        .join(evidence, "question_id", "left")
        .selectExpr(
            "question_id",
            "coalesce(evidence_rank, 0) AS evidence_rank",
            "source_job_id",
            *score_columns,
            "source_job_id IS NULL AS insufficient_evidence",
        )
    )


def rank_evidence(scored: DataFrame, config: RetrievalConfig) -> DataFrame:
    """Rank and keep each question's top-k pairs. Spark applies the limit before the shuffle."""
    rank = "row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, source_job_id)"
    return scored.select("*", *aliased_columns(evidence_rank=rank)).where(
        f"evidence_rank <= {config.k} AND similarity >= {config.min_similarity}D"
    )


def score_against_all(
    questions: DataFrame, ads: DataFrame, config: RetrievalConfig
) -> DataFrame:
    """Score questions against all ``ads`` and return a superset of each question's evidence."""
    queries = questions.selectExpr("question_id", "embedding", "array(0L) AS cells")
    return score_in_cells(
        queries, ads.selectExpr("source_job_id", "embedding", "0L AS cell"), config
    )


def score_in_cells(
    questions: DataFrame, ads: DataFrame, config: RetrievalConfig
) -> DataFrame:
    """Score each question against the ads in its ``cells`` with the same embedding dimension.

    A small set of questions is broadcast, and only ads whose ``cell`` is probed are read. A large
    set requires a shuffle.
    """
    if not fits_broadcast(questions):
        return _score_in_tiles(
            questions.withColumn("cell", explode("cells")), ads, config
        )
    queries = questions.toArrow().combine_chunks()
    query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()
    dimensions = pc.list_value_length(queries["embedding"]).take(query_indices)
    queries_by_cell = {
        k: query_indices[indices]
        for k, indices in _group_by_cell(pc.list_flatten(queries["cells"]), dimensions)
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            for cell, ad_indices in _group_by_cell(
                batch["cell"], pc.list_value_length(batch["embedding"])
            ):
                if cell in queries_by_cell:
                    scored_tile = _score_tile(
                        queries.take(queries_by_cell[cell]),
                        batch.take(ad_indices),
                        config,
                    )
                    yield from scored_tile.to_batches()

    probed_cells = ", ".join({f"{cell}L" for cell, _ in queries_by_cell}) or "NULL"
    return ads.where(f"cell IN ({probed_cells})").mapInArrow(
        score_batches, from_arrow_schema(_SCORED_SCHEMA)
    )


def _group_by_cell(
    cells: pa.Array, dimensions: pa.Array
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield each distinct (cell, embedding dimension) pair with its row indices."""
    table = pa.table(
        {"cell": cells, "length": dimensions, "row": np.arange(len(cells))}
    )
    groups = table.group_by(["cell", "length"], use_threads=False).aggregate(
        [("row", "list")]
    )
    for cell, dimension, row_indices in zip(
        groups["cell"], groups["length"], groups["row_list"]
    ):
        yield (cell.as_py(), dimension.as_py()), row_indices.values.to_numpy()


def _score_in_tiles(
    questions: DataFrame, ads: DataFrame, config: RetrievalConfig
) -> DataFrame:
    def score(question_tile: pa.Table, ad_tile: pa.Table) -> pa.Table:
        return _score_tile(question_tile, ad_tile, config)

    columns = ("embedding", "cell", "size(embedding) AS length")
    inputs = questions.selectExpr("question_id", *columns), ads.selectExpr(
        "source_job_id", *columns
    )
    return cogroup_by_tile(*inputs, ["length", "cell"]).applyInArrow(
        score, from_arrow_schema(_SCORED_SCHEMA)
    )


def _score_tile(
    questions: pa.Table, ads: pa.Table, config: RetrievalConfig
) -> pa.Table:
    if not questions.num_rows or not ads.num_rows:
        return _SCORED_SCHEMA.empty_table()
    ads = ads.sort_by("source_job_id")
    query_vectors = normalize_vectors(questions["embedding"])
    ad_vectors = normalize_vectors(ads["embedding"])
    batch_size = _SIMILARITY_BATCH_SIZE // len(ad_vectors) + 1
    results = []
    for offset in range(0, len(query_vectors), batch_size):
        query_indices, ad_indices, similarities = _find_top_k_rows(
            ad_vectors, query_vectors[offset : offset + batch_size], config
        )
        results.append((offset + query_indices, ad_indices, similarities))
    query_indices, ad_indices, similarities = map(
        np.concatenate, zip(*results, strict=True)
    )
    columns = [
        questions["question_id"].take(query_indices),
        ads["source_job_id"].take(ad_indices),
        similarities,
    ]
    return pa.table(columns, schema=_SCORED_SCHEMA)


def _find_top_k_rows(
    ad_vectors: np.ndarray, query_vectors: np.ndarray, config: RetrievalConfig
) -> tuple[np.ndarray, ...]:
    """Return the top-k query indices, ad indices and similarities; the lower ad index wins ties."""
    # Matrix multiplication may give identical rows slightly different scores, so use it only to
    # select candidates.
    approx_scores = query_vectors @ ad_vectors.T
    is_candidate = approx_scores >= config.min_similarity - 1e-9
    for query_index in np.flatnonzero(
        np.count_nonzero(is_candidate, axis=1) > 4 * config.k
    ):
        kth_score = np.partition(
            approx_scores[query_index, is_candidate[query_index]], -config.k
        )[-config.k]
        is_candidate[query_index] = approx_scores[query_index] >= kth_score - 1e-9
    query_indices, ad_indices = np.divmod(np.flatnonzero(is_candidate), len(ad_vectors))
    exact_scores = (ad_vectors[ad_indices] * query_vectors[query_indices]).sum(axis=1)
    ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    top_k = np.lexsort((-exact_scores, query_indices))[ranks < config.k]
    return query_indices[top_k], ad_indices[top_k], exact_scores[top_k]
