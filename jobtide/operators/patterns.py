"""Multi-pattern substring matching for non-empty literal patterns of any length.

A pattern set small enough to broadcast is compiled into an automaton (Aho and Corasick, 1975),
which scans each text once, in time linear in its length plus the number of matches. Larger sets
fall back to an equi-join between pattern prefixes and the texts' character n-grams.
"""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_set,
    expr,
    left,
    length,
    lit,
)

from jobtide.functions.expressions import aliased_columns, string_array
from jobtide.operators.joins import SizedTable, join_on_anchor
from jobtide.sources.files import Folder

# Upper bound on an automaton's size, as a multiple of the measured size of its patterns.
_AUTOMATON_OVERHEAD = 16

_ANCHOR_CHARACTERS = 8


class PatternSet:
    """A reusable matcher built from a table of ``pattern`` and ``label``."""

    def __init__(self, patterns: DataFrame, scratch: Folder | None = None):
        sized_patterns = SizedTable(
            patterns.select("pattern", "label").where("pattern != ''"), scratch
        )
        self._patterns = sized_patterns.rows
        self._is_empty = not sized_patterns.size
        self._automaton = None
        if sized_patterns.size and sized_patterns.fits(_AUTOMATON_OVERHEAD):
            automaton = ahocorasick.Automaton()
            labels = (
                sized_patterns.rows.toArrow()
                .group_by("pattern")
                .aggregate([("label", "distinct")])
            )
            for row in labels.to_pylist():
                automaton.add_word(row["pattern"], row["label_distinct"])
            automaton.make_automaton()
            self._automaton = patterns.sparkSession.sparkContext.broadcast(automaton)

    def tag(
        self, df: DataFrame, key: str, text_expr: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array of the distinct labels of patterns found in ``text_expr``.

        ``df`` must be unique by ``key``. Null text yields an empty array.
        """
        automaton = self._automaton
        empty_array = expr(string_array([]))
        if self._is_empty:
            return df.withColumn(output_col, empty_array)
        if automaton is None:
            matches = self._joined(
                df.select(key, *aliased_columns(text=text_expr)), key
            ).toDF(key, output_col)
            return df.join(matches, key, "left").withColumn(
                output_col, coalesce(output_col, empty_array)
            )

        @arrow_udf("array<string>")
        def match_labels(texts: pa.Array) -> pa.Array:
            search = automaton.value.iter
            label_sets = (
                {label for _, labels in search(text or "") for label in labels}
                for text in texts.to_numpy(zero_copy_only=False)
            )
            return pa.array(map(list, label_sets), pa.list_(pa.string()))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
        return df.withColumn(
            output_col, match_labels.asNondeterministic()(expr(text_expr))
        )

    def _joined(self, texts: DataFrame, key: str) -> DataFrame:
        anchored_patterns = self._patterns.distinct().withColumn(
            "anchor", left("pattern", lit(_ANCHOR_CHARACTERS))
        )
        anchor_lengths = anchored_patterns.select(
            collect_set(length("anchor"))
        ).first()[0]
        ngrams = " || ".join(
            f"regexp_extract_all(text, '(?s)(?=(.{{{n}}})).')" for n in anchor_lengths
        )
        return (
            join_on_anchor(texts, key, f"array_distinct({ngrams})", anchored_patterns)
            .where("contains(text, pattern)")
            .groupBy(key)
            .agg(collect_set("label"))
        )
