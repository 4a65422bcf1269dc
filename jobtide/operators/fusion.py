"""Reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009) of a question's two rankings.

A question may match every ad, so its candidates are never sorted in a single task. Only those near
the top of either ranking can reach the top k, and each task prunes locally before the shuffle.
Their exact ranks in both rankings are then computed from candidate counts per score.
"""

from functools import reduce

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.joins import lookup
from jobtide.operators.running import OrderedGroups, running_sum
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize

SCORE_COLUMNS = ("word_score", "similarity")

_PAIR_KEYS = ["question_id", "source_job_id"]
_LEVEL_KEYS = ["question_id", "ranking", "level"]


def fuse_rankings(
    lexical_scores: DataFrame,
    semantic_scores: DataFrame,
    k: int,
    scratch: Folder | None = None,
    rank_constant: int = 60,
    decimals: int = 6,
) -> DataFrame:
    """Return the top ``k`` ads for each question by reciprocal rank fusion.

    The output includes ``SCORE_COLUMNS``, ``fused_score`` and ``evidence_rank``. Each non-null
    score contributes ``1 / (rank_constant + rank)``. Scores that are equal to ``decimals`` places
    share the better rank, and ties in the fused score go to the smaller id.
    """
    scored = materialize(
        lexical_scores.join(semantic_scores, _PAIR_KEYS, "full"), scratch
    )
    levels = [f"-round({score}, {decimals})" for score in SCORE_COLUMNS]
    scored = scored.select("*", *aliased_columns(levels=f"array({', '.join(levels)})"))
    candidates = materialize(_prune_candidates(scored, k, rank_constant), scratch)
    fused = (
        _explode_score_levels(candidates)
        .join(_rank_score_levels(scored, candidates, scratch), _LEVEL_KEYS)
        .groupBy(*_PAIR_KEYS, *SCORE_COLUMNS)
        .agg(*aliased_columns(fused_score=f"sum(1D / ({rank_constant} + place))"))
    )
    rank = "row_number() OVER (PARTITION BY question_id ORDER BY fused_score DESC, source_job_id)"
    return fused.select("*", *aliased_columns(evidence_rank=rank)).where(
        f"evidence_rank <= {k}"
    )


def _prune_candidates(scored: DataFrame, k: int, rank_constant: int) -> DataFrame:
    """Drop ads that cannot reach the top ``k``.

    An ad beyond rank ``rank_constant + 2k`` in both rankings scores less than rank ``k`` alone
    contributes. Among ads tied in one ranking, only the top ``k`` by the other score can qualify.
    """

    def get_top_candidates(score_index: int) -> DataFrame:
        order = f"levels[{score_index}], levels[{1 - score_index}] NULLS LAST, source_job_id"
        row_number = f"row_number() OVER (PARTITION BY question_id ORDER BY {order})"
        ranked = scored.dropna(subset=SCORE_COLUMNS[score_index]).select(
            "*", *aliased_columns(number=row_number)
        )
        return ranked.where(f"number < {rank_constant + 3 * k}").drop("number")

    return reduce(
        DataFrame.union, map(get_top_candidates, range(len(SCORE_COLUMNS)))
    ).distinct()


def _explode_score_levels(scored: DataFrame) -> DataFrame:
    return scored.selectExpr("*", "posexplode(levels) AS (ranking, level)").dropna(
        subset="level"
    )


def _rank_score_levels(
    scored: DataFrame, candidates: DataFrame, scratch: Folder | None
) -> DataFrame:
    """Compute each score level's rank (``place``) per ranking, down to the lowest candidate."""
    ranking_keys = _LEVEL_KEYS[:-1]
    cutoffs = (
        _explode_score_levels(candidates)
        .groupBy(*ranking_keys)
        .agg(*aliased_columns(depth="max(level)"))
    )
    counts = (
        _explode_score_levels(scored)
        .groupBy(*_LEVEL_KEYS)
        .agg(*aliased_columns(ads="count(*)"))
    )
    counts = materialize(
        lookup(counts, cutoffs, ranking_keys).where("level <= depth"), scratch
    )
    running_counts = OrderedGroups.of(counts, ranking_keys, ["level"]).with_running(
        so_far=running_sum("ads")
    )
    return running_counts.to_frame().select(
        *_LEVEL_KEYS, *aliased_columns(place="so_far - ads + 1")
    )
