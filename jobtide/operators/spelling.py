"""Fuzzy-match names, using prefix filtering to find all similar pairs without a cross join.

Each name is represented by its character trigrams, and one edit changes at most three of them. If
every name's trigrams are sorted in the same order, rarest first, the prefixes of two similar names
must overlap (Chaudhuri, Ganti and Kaushik, 2006). Every combination of three prefix trigrams is
used as a blocking key (Wang et al., 2016), which unrelated names rarely share even when they are
made of the same syllables. Frequent words, such as legal forms, do not generate candidate pairs.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.graphs import connected_components
from jobtide.operators.joins import SizedTable, salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

_NGRAM_SIZE = 3
_NGRAMS_PER_SIGNATURE = 3


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold for treating two names as similar.

    Allows one edit per ``characters_per_edit`` characters of the longer name, up to ``max_edits``.
    """

    max_edits: int = 2
    characters_per_edit: int = 5

    def __post_init__(self) -> None:
        if self.characters_per_edit <= _NGRAM_SIZE:
            raise ValueError(
                "With so many edits, similar names need have no gram in common."
            )

    def edits_allowed(self, length: str) -> str:
        """Build the edit distance limit for a pair whose longer name has the given ``length``."""
        return f"int(least({self.max_edits}, {length} DIV {self.characters_per_edit}))"

    def edits_possible(self, length: str) -> str:
        """Build the edit distance limit between a name of this ``length`` and any other name.

        Accounts for each edit potentially making the other name longer.
        """
        return (
            f"int(least({self.max_edits}, {length} DIV {self.characters_per_edit - 1}))"
        )


def canonicalise_spellings(
    occurrences: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return ``uses``, ``similar_names`` and ``canonical_name`` per distinct non-null ``name``.

    The canonical name is the most frequent one in its connected component of similar names. Ties
    go to the lexicographically smallest name.
    """
    with scratch_folder(occurrences.sparkSession, "spellings") as scratch:
        counts = (
            occurrences.dropna(subset="name")
            .groupBy("name")
            .agg(*aliased_columns(uses="count(*)"))
        )
        names = materialize(counts, scratch)
        pairs = materialize(find_similar_pairs(names, tolerance, scratch), scratch)
        neighbours = (
            pairs.selectExpr("stack(2, name, other, other, name) AS (name, other)")
            .groupBy("name")
            .agg(*aliased_columns(similar_names="sort_array(collect_list(other))"))
        )
        components = connected_components(pairs, scratch).toDF("name", "chain")
        clustered_names = materialize(names.join(components, "name"), scratch)
        canonical_names = clustered_names.groupBy("chain").agg(
            *aliased_columns(canonical="min_by(name, (-uses, name))")
        )
        name_mapping = salted_join(
            clustered_names.drop("uses"), canonical_names, "chain"
        )
        return materialize(
            names.join(neighbours, "name", "left")
            .join(name_mapping, "name", "left")
            .selectExpr(
                "name",
                "uses",
                "coalesce(similar_names, array()) AS similar_names",
                "coalesce(canonical, name) AS canonical_name",
            )
        )


def find_similar_pairs(
    names: DataFrame, tolerance: EditTolerance, scratch: Folder
) -> DataFrame:
    """Return all similar pairs with ``name < other``. The input names must be distinct."""
    max_distance = tolerance.edits_allowed("greatest(length(name), length(other))")
    candidates = generate_candidate_pairs(names, tolerance, scratch)
    return candidates.where(f"levenshtein(name, other, {max_distance}) > 0").distinct()


def generate_candidate_pairs(
    names: DataFrame, tolerance: EditTolerance, scratch: Folder
) -> DataFrame:
    """Return the pairs that pass the prefix filter, with one row per shared signature."""

    def build_signature(positions: tuple[int, ...]) -> str:
        ngrams = ", ".join(f"prefix[{position}]" for position in positions)
        return f"IF(size(prefix) > {positions[-1]}, xxhash64({ngrams}), NULL)"

    max_prefix_length = _NGRAM_SIZE * tolerance.max_edits + _NGRAMS_PER_SIGNATURE
    signatures = ", ".join(
        map(
            build_signature,
            combinations(range(max_prefix_length), _NGRAMS_PER_SIGNATURE),
        )
    )
    prefixes = materialize(_build_ngram_prefixes(names, tolerance, scratch), scratch)
    name_signatures = prefixes.selectExpr(
        "name", f"explode_outer(array({signatures})) AS signature"
    ).dropna()
    pairs = salted_join(
        name_signatures,
        name_signatures.toDF("other", "signature").hint("merge"),
        "signature",
        "inner",
    )
    return pairs.where("name < other").select("name", "other")


def _build_ngram_prefixes(
    names: DataFrame, tolerance: EditTolerance, scratch: Folder
) -> DataFrame:
    """Return the rarest n-grams, including duplicates, of each name long enough to fuzzy-match."""
    max_edits = tolerance.edits_possible("length(name)")
    padding = f"space({_NGRAM_SIZE - 1})"
    ngrams = f"regexp_extract_all({padding} || name || {padding}, '(?s)(?=(.{{{_NGRAM_SIZE}}})).')"
    ngrams = names.where(f"{max_edits} > 0").selectExpr(
        "name", f"explode({ngrams}) AS gram"
    )
    frequencies = SizedTable(ngrams.groupBy("gram").count(), scratch)
    rarest_first = "sort_array(collect_list((count, gram))).gram"
    prefix = f"slice({rarest_first}, 1, {_NGRAM_SIZE} * {max_edits} + {_NGRAMS_PER_SIGNATURE})"
    return (
        frequencies.lookup(ngrams, "gram")
        .groupBy("name")
        .agg(*aliased_columns(prefix=prefix))
    )
