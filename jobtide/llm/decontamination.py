"""Detect benchmark contamination in training text using a positional inverted index.

The index is a Parquet table of postings, each holding a ``term`` (the 64-bit hash of a word), a
``doc`` and a ``position``. Postings are sorted by term within each partition, so building the index
needs no shuffle and common words cause no skew. The index can be persisted and reused across
benchmarks.

Each sliding window of a benchmark item is matched by intersecting its terms' posting lists, shifted
by each term's offset in the window. The rarest term generates candidate positions and the second
rarest prunes most of them. The longer posting lists of the other terms are read only for the
remaining documents.

The implementation uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.joins import fits_broadcast, lookup, salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder

# Non-alphanumeric ASCII characters. Java regexes match an explicit list faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Lowercase only A-Z. For ASCII words, ``lower`` is equivalent to ``translate`` and much faster.
_TERM = """xxhash64(IF(octet_length(word) = length(word), lower(word),
    translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
))"""

# For sorted integers, delta encoding is smaller and much faster to write than dictionary encoding.
_POSTING_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class WindowMatches:
    """Matches of benchmark windows in the corpus. Duplicate windows are searched only once."""

    documents: DataFrame
    windows: DataFrame
    places: DataFrame

    def occurrences(self) -> DataFrame:
        """Return one row per match between a document and an item window.

        Columns are ``doc_id``, ``start``, ``item_id``, ``item_start``, ``n_words`` and
        ``distance``. Starts are zero-based word offsets. The distance is the largest displacement
        of any word when the window is aligned on its rarest term, or 0 for an exact match.
        """
        doc_matches = lookup(self.places, self.documents.select("doc", "doc_id"), "doc")
        return lookup(doc_matches, self.windows, "window").selectExpr(
            "doc_id", "start", "item_id", "item_start", "width AS n_words", "distance"
        )

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``n_near`` per indexed row.

        ``n_hit`` counts the words covered by an exact match. ``item_ids`` holds the sorted,
        distinct, non-null ids of the items with an exact match. ``n_near`` counts inexact matches.
        """
        exact_matches = self.places.where("distance = 0")
        hit_counts = (
            exact_matches.selectExpr(
                "doc", "explode(sequence(start, start + width - 1)) AS position"
            )
            .groupBy("doc")
            .agg(*aliased_columns(n_hit="count(DISTINCT position)"))
        )
        window_items = self.windows.select("window", "item_id").distinct()
        matched_items = (
            lookup(
                exact_matches.select("doc", "window").distinct(), window_items, "window"
            )
            .groupBy("doc")
            .agg(*aliased_columns(item_ids="sort_array(collect_set(item_id))"))
        )
        near_counts = (
            self.places.where("distance > 0")
            .groupBy("doc")
            .agg(*aliased_columns(n_near="count(*)"))
        )
        return (
            self.documents.join(hit_counts, "doc", "left")
            .join(matched_items, "doc", "left")
            .join(near_counts, "doc", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(item_ids, array()) AS item_ids",
                "coalesce(n_near, 0) AS n_near",
            )
        )

    def passages(self) -> DataFrame:
        """Merge overlapping or adjacent exact matches into ``doc_id``, ``start``, ``end`` spans.

        ``end`` is exclusive. Matches are sorted per document, with at most one match per start
        position and width, regardless of how many items share the window.
        """
        window_spec = "PARTITION BY doc ORDER BY start, width"
        preceding_spec = (
            f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return (
            self.places.where("distance = 0")
            .select(
                "*",
                *aliased_columns(
                    opens=f"start > coalesce(max(start + width) OVER ({preceding_spec}), -1)"
                ),
            )
            .select(
                "*", *aliased_columns(passage=f"count_if(opens) OVER ({window_spec})")
            )
            .groupBy("doc", "passage")
            .agg(*aliased_columns(first="min(start)", end="max(start + width)"))
            .join(self.documents, "doc")
            .selectExpr("doc_id", "first AS start", "end")
        )

    def by_item(self) -> DataFrame:
        """Summarize leakage per benchmark item, to show which are still usable for evaluation.

        For each ``item_id``, ``n_words`` is its word count, ``n_leaked`` counts the words covered
        by an exact match, and ``n_documents`` counts the indexed rows with such a match. Items
        without words are omitted. Items sharing an id, including null, are merged by word position.
        """
        exact_matches = (
            self.places.where("distance = 0").select("window", "doc").distinct()
        )
        leaked = exact_matches.select(
            "window", *aliased_columns(is_leaked="true")
        ).distinct()
        words = lookup(self.windows, leaked, "window", "left").selectExpr(
            "item_id",
            "is_leaked",
            "explode(sequence(item_start, item_end - 1)) AS word",
        )
        words = words.groupBy("item_id", "word").agg(
            *aliased_columns(is_leaked="bool_or(is_leaked)")
        )
        window_items = self.windows.select("window", "item_id").distinct()
        item_docs = (
            lookup(exact_matches, window_items, "window")
            .select("item_id", "doc")
            .distinct()
        )
        counts = aliased_columns(
            n_words="count(word)",
            n_leaked="count_if(is_leaked)",
            n_documents="count(doc)",
        )
        return (
            words.unionByName(item_docs, allowMissingColumns=True)
            .groupBy("item_id")
            .agg(*counts)
        )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings. Each document ends with a null-term sentinel holding its ``doc_id``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word in ``text``, writing to a new folder at ``path`` or a temporary one.

        A null text has no words. Each row is a separate document, even if its ``doc_id`` is null
        or duplicated. Other columns are ignored, and empty input gives an empty index. Each task
        holds one text's words in memory at a time, and its sort can spill to disk.
        """
        path = path or f"{scratch_folder(docs.sparkSession, 'postings').path}/postings"
        # The generated ids are nondeterministic, but safe to use as join keys once written.
        tokenized = docs.select(
            "doc_id",
            *aliased_columns(doc="monotonically_increasing_id()", words=_words()),
        )
        (
            tokenized.selectExpr(
                "doc_id", "doc", "posexplode(words || array('')) AS (position, word)"
            )
            .selectExpr(
                f"IF(word = '', NULL, {_TERM}) AS term",
                "doc",
                "position",
                "IF(word = '', doc_id, NULL) AS doc_id",
            )
            .sortWithinPartitions("term")
            .write.options(**_POSTING_FORMAT)
            .parquet(path)
        )
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written to ``path`` by :meth:`build`."""
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The surrogate key ``doc``, ``doc_id`` and ``n_words`` of every indexed row."""
        sentinels = self.postings.where("term IS NULL")
        return sentinels.selectExpr("doc", "doc_id", "bigint(position) AS n_words")

    def search(
        self, items: DataFrame, window_words: int = 10, slop: int = 0
    ) -> WindowMatches:
        """Search the index for every sliding window of ``window_words`` words in ``items``.

        ``items`` must have ``item_id`` and ``text`` columns. Shorter items are matched whole, and
        items without words match nothing. ``slop`` lets each word be up to that many positions from
        its expected position, which tolerates insertions and transpositions.
        """
        results_dir = scratch_folder(items.sparkSession, "matches")
        with scratch_folder(items.sparkSession, "search") as scratch_dir:
            windows = materialize(
                _windows(items, window_words, scratch_dir), results_dir
            )
            terms = materialize(
                self._terms_by_rarity(windows, scratch_dir), scratch_dir
            )
            rarest = terms.where("rarity = 1")
            second_rarest = terms.where("rarity = least(2, width)")
            remaining_terms = terms.where("rarity >= least(3, width)")
            candidates = lookup(self._lists(rarest), rarest, "term").selectExpr(
                "doc", "position - offset AS start", "window", "width", "0 AS distance"
            )
            pruned = materialize(
                _intersect_postings(
                    candidates, second_rarest, self._lists(second_rarest), slop
                ),
                scratch_dir,
            )
            postings = _prefilter_postings(self._lists(remaining_terms), pruned, "doc")
            matches = _intersect_postings(
                pruned, remaining_terms, postings, slop
            ).where("found >= width - 2")
            spans = windows.select(
                "*", *aliased_columns(item_end="item_start + size(terms)")
            ).drop("terms")
            return WindowMatches(
                self.documents, spans, materialize(matches, results_dir)
            )

    def _lists(self, terms: DataFrame) -> DataFrame:
        return _prefilter_postings(
            self.postings.select("term", "doc", "position"), terms, "term"
        )

    def _terms_by_rarity(self, windows: DataFrame, scratch_dir: Folder) -> DataFrame:
        """Return each distinct window's terms with their ``offset``, ranked rarest first."""
        terms = materialize(
            windows.select("window", "terms")
            .distinct()
            .selectExpr(
                "window", "size(terms) AS width", "posexplode(terms) AS (offset, term)"
            ),
            scratch_dir,
        )
        term_counts = materialize(
            self._lists(terms).groupBy("term").count(), scratch_dir
        )
        rarity = (
            "row_number() OVER (PARTITION BY window ORDER BY count NULLS FIRST, offset)"
        )
        terms_with_counts = lookup(terms, term_counts, "term", "left")
        return terms_with_counts.select(*terms.columns, *aliased_columns(rarity=rarity))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose ``doc_id`` has an exact match with a benchmark window, keeping all columns.

    Rows sharing an id, including null, are kept or dropped together.
    """
    report = PositionalIndex.build(docs).search(items, window_words).by_document()
    contaminated_ids = materialize(
        report.where("n_hit > 0").select("doc_id").distinct()
    )
    hinted_ids = (
        broadcast(contaminated_ids)
        if fits_broadcast(contaminated_ids)
        else contaminated_ids
    )
    return docs.join(
        hinted_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "left_anti"
    )


def mask_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = 10, mask: str = "[removed]"
) -> DataFrame:
    """Replace each benchmark passage in ``text`` with ``mask``, keeping all rows and columns.

    This avoids dropping a long document over a single quotation. A passage spans from the start of
    its first word to the end of its last, and the surrounding text is unchanged. Each row is masked
    based on its own text, regardless of ``doc_id``. Null text stays null, and empty input gives
    empty output. Texts are shuffled only if the passage table is too large to broadcast.
    """
    # Include the id in the join key so that heavily duplicated texts do not cause skew.
    join_key = expr("concat_ws(':', string(doc_id), sha2(string(text), 256))")
    index = PositionalIndex.build(docs.select(join_key.alias("doc_id"), "text"))
    passages = index.search(items, window_words).passages().distinct()
    spans = materialize(
        passages.groupBy(*aliased_columns(key="doc_id")).agg(
            *aliased_columns(
                starts="sort_array(collect_list(start))",
                ends="sort_array(collect_list(end))",
            )
        )
    )
    # Each element of ``parts`` is a word plus its trailing separators.
    parts_expr = (
        f"regexp_extract_all(row.text, r'[^{_SEPARATORS}]+[{_SEPARATORS}]*', 0)"
    )
    masked_segments_expr = f"""transform(ends, (stop, number) -> concat(
        mask,
        regexp_replace(parts[stop - 1], r'^[^{_SEPARATORS}]+', ''),
        array_join(
            slice(parts, stop + 1, coalesce(get(starts, number + 1), size(parts)) - stop), ''
        )
    ))"""
    masked_text_expr = f"""IF(starts IS NULL, row.text, concat(
        regexp_extract(row.text, r'^[{_SEPARATORS}]*', 0),
        array_join(slice(parts, 1, starts[0]) || {masked_segments_expr}, '')
    ))"""
    return (
        docs.select(
            struct("*").alias("row"), join_key.alias("key"), lit(mask).alias("mask")
        )
        .join(broadcast(spans) if fits_broadcast(spans) else spans, "key", "left")
        .select("*", *aliased_columns(parts=f"IF(starts IS NULL, NULL, {parts_expr})"))
        .select(col("row").withField("text", expr(masked_text_expr)).alias("row"))
        .select("row.*")
    )


def _words() -> str:
    return f"array_remove(split(coalesce(string(text), ''), r'[{_SEPARATORS}]'), '')"


def _windows(items: DataFrame, width: int, scratch_dir: Folder) -> DataFrame:
    """Generate each item's sliding windows. Windows with equal ``terms`` share a ``window`` id."""
    starts_expr = f"sequence(1, greatest(size(terms) - {width - 1}, 1))"
    windows_expr = f"transform({starts_expr}, first -> slice(terms, first, {width}))"
    windows = materialize(
        items.select(
            "item_id", *aliased_columns(terms=f"transform({_words()}, word -> {_TERM})")
        )
        .selectExpr("item_id", f"posexplode({windows_expr}) AS (item_start, terms)")
        .where("size(terms) > 0")
        .withColumn("row", monotonically_increasing_id()),
        scratch_dir,
    )
    window_ids = windows.groupBy("terms").agg(*aliased_columns(window="min(row)"))
    return salted_join(windows, window_ids, "terms").drop("row")


def _prefilter_postings(
    postings: DataFrame, filter_df: DataFrame, key: str
) -> DataFrame:
    """Filter postings by broadcast semi-join, deferring to the next join if the keys do not fit."""
    keys = filter_df.select(key).distinct()
    return (
        postings.join(broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else postings
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates matching any of their window's ``terms``, counting matches in ``found``."""
    return (
        lookup(candidates, terms.select("window", "offset", "term"), "window")
        .selectExpr("*", f"explode(sequence({-slop}, {slop})) AS shift")
        .withColumn("position", expr("start + offset + shift"))
        .join(postings, ["doc", "position", "term"])
        .groupBy("doc", "start", "window", "width", "distance", "offset")
        .agg(*aliased_columns(nearest="min(abs(shift))"))
        .groupBy("doc", "start", "window", "width")
        .agg(
            *aliased_columns(
                found="count(*)", distance="max(greatest(distance, nearest))"
            )
        )
    )
