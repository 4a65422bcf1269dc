"""Keep the stored search indexes in sync with the current ads.

A stale index returns closed vacancies and misses new ones, while a full rebuild reparses all text.
These jobs update an index incrementally for ads that have opened, changed or closed, and commit it
atomically with the state it reflects. The store can then be used as a search's ``index_dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.retrieval import get_open_ad_vectors
from jobtide.operators.vector_index import INDEXED_ADS, ClusteredAds
from jobtide.operators.word_index import INDEXED_WORDS, WordIndex
from jobtide.plans import batches
from jobtide.plans.backlog import Backlog
from jobtide.sources.store import TableStore, Transaction
from jobtide.sources.tables import AD_VECTORS, CURRENT_ADS, FEED_EVENTS, STATE_REQUESTS


def refresh_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending state requests, update the word index, and return the ad count per word."""
    return _apply_requests(spark, data_dir, output_dir, _update_words).read(
        INDEXED_WORDS
    )


def refresh_evidence_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending state requests, update the vector index, and return each ad's cell."""
    vectors = AD_VECTORS.read(spark, data_dir)
    store = _apply_requests(
        spark, data_dir, output_dir, lambda tables: _update_vectors(tables, vectors)
    )
    return store.read(INDEXED_ADS).select("source_job_id", "cell")


def refresh_indexes(
    store: TableStore, vectors: DataFrame | None = None
) -> dict[str, int]:
    """Sync a store's word index, and its vector index if ``vectors`` is given, with its open ads.

    Missing indexes are built. Returns the number of ads inserted, updated or deleted, keyed by
    ``words`` and ``vectors``. Both indexes commit atomically, so a failed refresh is safe to retry.
    """
    with store.transaction() as tables:
        change_counts = {"words": _update_words(tables)}
        if vectors is not None:
            change_counts["vectors"] = _update_vectors(tables, vectors)
    return change_counts


def _update_words(tables: Transaction) -> int:
    return WordIndex.refresh(tables.read(CURRENT_ADS.name), tables)


def _update_vectors(tables: Transaction, vectors: DataFrame) -> int:
    return ClusteredAds.refresh(
        get_open_ad_vectors(vectors, tables.read(CURRENT_ADS.name)), tables
    )


def _apply_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    update_index: Callable[[Transaction], int],
) -> TableStore:
    """Refresh the index before and after applying requests, so it is correct even if they fail."""
    store = TableStore(spark, output_dir).starting_from(
        data_dir, FEED_EVENTS, CURRENT_ADS
    )
    with store.transaction() as tables:
        update_index(tables)
    with store.transaction() as tables:
        if backlog := Backlog.of_table(
            tables, STATE_REQUESTS, data_dir, batches.REQUESTS
        ):
            batches.store_requests(tables, backlog.read())
            backlog.mark_taken(tables)
            update_index(tables)
    return store
