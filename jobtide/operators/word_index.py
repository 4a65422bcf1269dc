"""An inverted index over job ad text, with BM25 scoring.

Each posting holds the per-ad statistics needed for scoring, so a search reads only the postings for
the query terms and never the ad text. Postings are sorted by word within each partition, so common
words cause no skew. Postings do not depend on other ads, so the index can be refreshed
incrementally from the changed ads alone.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobtide.functions.expressions import aliased_columns
from jobtide.functions.text import TERM_CHARACTERS, redact_contacts
from jobtide.operators.changes import AD_VERSION_COLUMNS, KeySet, get_changed_ad_ids
from jobtide.operators.joins import (
    BatchScope,
    SizedTable,
    lookup,
    with_global_aggregates,
)
from jobtide.operators.search import has_filter
from jobtide.operators.staging import IS_OPEN, with_ad_fields
from jobtide.session import run_concurrently
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import Snapshot, Transaction
from jobtide.sources.tally import ObservedMetrics

WORD_POSTINGS = "word_postings"
INDEXED_WORDS = "indexed_words"
WORD_TOTALS = "word_totals"
INDEXED_VERSIONS = "indexed_versions"

_TEXT_FIELDS = ("title", "description")


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``) and length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    @property
    def weight(self) -> str:
        """SQL expression for one posting's contribution to the BM25 score."""
        length_norm = f"{1 - self.b}D + {self.b}D * ad_words / mean_words"
        return f"rarity * {self.k1 + 1}D * uses / (uses + {self.k1}D * ({length_norm}))"


def tokenise_text(text: str) -> str:
    """Build SQL for lower-cased tokens of letters, digits, ``+`` and ``#``; null has no tokens."""
    tokens = f"regexp_extract_all(coalesce({text}, ''), r'[{TERM_CHARACTERS}]+', 0)"
    return f"transform({tokens}, run -> lower(run))"


@dataclass(frozen=True)
class WordIndex:
    """Postings, per-word document frequencies (``ad_count``) and one row of corpus totals."""

    postings: DataFrame
    words: DataFrame
    totals: DataFrame

    @classmethod
    def build(cls, ads: DataFrame, tables: Transaction) -> "WordIndex":
        """Index titles and descriptions, redacting contact details before anything is stored."""
        # Invalidate any recorded ad versions, since they do not describe this input.
        tables.position.pop(INDEXED_VERSIONS, None)
        totals = ObservedMetrics(
            all_ads="count(*)", all_words="coalesce(sum(size(words)), 0)"
        )
        postings = tables.replace(
            WORD_POSTINGS, _build_postings(totals.of(_extract_sorted_words(ads)))
        )
        total_columns = aliased_columns(
            **{name: f"{count}L" for name, count in totals.values.items()}
        )
        doc_freqs = postings.groupBy("word").agg(*aliased_columns(ad_count="count(*)"))
        run_concurrently(
            tables.spark,
            lambda: tables.replace(INDEXED_WORDS, doc_freqs),
            lambda: tables.replace(
                WORD_TOTALS, tables.spark.range(1).select(*total_columns)
            ),
        )
        return cls.load(tables)

    @classmethod
    def of_open_ads(cls, current_ads: DataFrame, tables: Transaction) -> "WordIndex":
        """Run :meth:`build` on the open ads and record their versions for :meth:`refresh`."""
        open_ads = current_ads.where(IS_OPEN)
        index = cls.build(with_ad_fields(open_ads, *_TEXT_FIELDS), tables)
        tables.replace(INDEXED_VERSIONS, open_ads.select(*AD_VERSION_COLUMNS))
        tables.position[INDEXED_VERSIONS] = tables.version
        return index

    @classmethod
    def refresh(cls, current_ads: DataFrame, tables: Transaction) -> int:
        """Sync the stored index with ``current_ads`` and return the number of affected ads.

        The result matches a full rebuild, but only newly opened or changed ads are parsed. An ad's
        previous words are read from its postings. An index without recorded versions is rebuilt.
        """
        if INDEXED_VERSIONS not in tables.position:
            return cls.of_open_ads(current_ads, tables).totals.first().all_ads
        stored_index = cls.load(tables)
        open_ads = current_ads.where(IS_OPEN)
        with scratch_folder(tables.spark, "words") as scratch:
            changed_ids = KeySet(
                get_changed_ad_ids(open_ads, tables.read(INDEXED_VERSIONS)), scratch
            )
            if changed_ids.count:
                changed_ads = changed_ids.only(open_ads)
                postings = _build_postings(
                    _extract_sorted_words(with_ad_fields(changed_ads, *_TEXT_FIELDS))
                )
                old_postings = tables.read(WORD_POSTINGS, changed_ids.only)
                new_postings, _ = run_concurrently(
                    tables.spark,
                    lambda: changed_ids.replace(tables, WORD_POSTINGS, postings),
                    lambda: changed_ids.replace(
                        tables,
                        INDEXED_VERSIONS,
                        changed_ads.select(*AD_VERSION_COLUMNS),
                    ),
                )
                stored_index._carry(
                    materialize(
                        _compute_word_count_deltas(old_postings, new_postings), scratch
                    ),
                    tables,
                    scratch,
                )
        return changed_ids.count

    def _carry(self, deltas: DataFrame, tables: Transaction, scratch: Folder) -> None:
        """Apply ``deltas`` to the document frequencies and corpus totals, dropping unused words."""
        nonzero_deltas = deltas.where("ad_count != 0").select("word", "ad_count")
        changed_words = KeySet(nonzero_deltas.select("word"), scratch)
        doc_freqs = (
            changed_words.only(self.words).unionByName(nonzero_deltas).groupBy("word")
        )
        doc_freqs = doc_freqs.agg(*aliased_columns(ad_count="sum(ad_count)")).where(
            "ad_count > 0"
        )
        token_counts = self.totals.select("all_words").union(deltas.select("uses"))
        totals = with_global_aggregates(
            token_counts.agg(*aliased_columns(all_words="sum(all_words)")),
            tables.read(INDEXED_VERSIONS),
            all_ads="count(*)",
        )
        run_concurrently(
            tables.spark,
            lambda: changed_words.replace(tables, INDEXED_WORDS, doc_freqs),
            lambda: tables.replace(WORD_TOTALS, totals.select(*self.totals.columns)),
        )

    @classmethod
    def load(cls, tables: Snapshot) -> "WordIndex":
        """Load the index written by :meth:`build`."""
        return cls(*map(tables.read, (WORD_POSTINGS, INDEXED_WORDS, WORD_TOTALS)))

    def score(
        self,
        questions: DataFrame,
        matches: DataFrame,
        bm25: Bm25 = Bm25(),
        scratch: Folder | None = None,
    ) -> DataFrame:
        """Compute the BM25 ``word_score`` of each ad sharing a word with each ``question_text``.

        A question with filters is scored only against its ``matches``, so its cost scales with the
        number of matches.
        """
        query_terms = questions.select(
            "question_id",
            *aliased_columns(
                is_filtered=has_filter(questions), words=tokenise_text("question_text")
            ),
        ).selectExpr(
            "question_id", "is_filtered", "explode(array_distinct(words)) AS word"
        )
        filter_to_query_terms = BatchScope(query_terms.count()).only(
            query_terms, "word"
        )
        term_stats = with_global_aggregates(
            filter_to_query_terms(self.words),
            self.totals,
            all_ads="max(all_ads)",
            mean_words="max(try_divide(all_words, all_ads))",
        )
        idf = "ln(1 + (all_ads - ad_count + 0.5D) / (ad_count + 0.5D))"
        terms = lookup(
            query_terms,
            term_stats.select("word", "mean_words", *aliased_columns(rarity=idf)),
            "word",
        )
        terms = SizedTable(terms, scratch)
        postings = filter_to_query_terms(self.postings)
        unfiltered_hits = lookup(postings, terms.rows.where("NOT is_filtered"), "word")
        filtered_hits = (
            terms.lookup(matches.select("question_id", "source_job_id"), "question_id")
            .where("is_filtered")
            .join(postings, ["source_job_id", "word"])
        )
        return (
            unfiltered_hits.unionByName(filtered_hits)
            .groupBy("question_id", "source_job_id")
            .agg(*aliased_columns(word_score=f"sum({bm25.weight})"))
        )


def _extract_sorted_words(ads: DataFrame) -> DataFrame:
    redacted_fields = ", ".join(redact_contacts(field)[0] for field in _TEXT_FIELDS)
    sorted_words = "sort_array({})".format(
        tokenise_text(f"concat_ws(' ', {redacted_fields})")
    )
    return ads.select("source_job_id", *aliased_columns(words=sorted_words))


def _build_postings(ads: DataFrame) -> DataFrame:
    # The words are sorted, so a term's frequency is the distance between consecutive run ends.
    run_ends = "filter(transform(words, (_, i) -> i + 1), i -> NOT get(words, i) <=> words[i - 1])"
    # posexplode_outer stops the optimizer from inferring a non-empty filter on the array. That
    # filter would redact, tokenise and sort the whole text again for every word.
    return (
        ads.select("*", *aliased_columns(ends=run_ends))
        .selectExpr("*", "posexplode_outer(ends) AS (run, run_end)")
        .where("run IS NOT NULL")
        .selectExpr(
            "words[run_end - 1] AS word",
            "source_job_id",
            "run_end - coalesce(get(ends, run - 1), 0) AS uses",
            "size(words) AS ad_words",
        )
        .sortWithinPartitions("word")
    )


def _compute_word_count_deltas(
    old_postings: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """Compute each word's net change in ad count and occurrences when postings are replaced."""
    signed_counts = new_postings.selectExpr("word", "1 AS ads", "uses").union(
        old_postings.selectExpr("word", "-1", "-uses")
    )
    return signed_counts.groupBy("word").agg(
        *aliased_columns(ad_count="sum(ads)", uses="sum(uses)")
    )
