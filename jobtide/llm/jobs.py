"""Corpus processing jobs over ``documents``, ``embeddings``, ``pages`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from jobtide.llm import collocations, packing, paragraph_sketch, simhash
from jobtide.llm.decontamination import PositionalIndex
from jobtide.llm.embedding_dedup import exact_link_counts, near_duplicate_vectors
from jobtide.llm.hard_negatives import find_hard_negatives
from jobtide.llm.language_id import LanguageIdentifier
from jobtide.llm.language_model import LanguageModel
from jobtide.llm.merge_dropout import PieceCodec
from jobtide.llm.secret_scan import PATTERN_KINDS, find_secrets
from jobtide.llm.token_files import TokenFiles
from jobtide.llm.tokenizing import DocumentEncoder, vocabulary_path
from jobtide.llm.url_filter import classify_urls, build_url_rules
from jobtide.sources.scratch import scratch_folder

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.95
MERGE_DROPOUT = 0.1
SEQUENCE_TOKENS = 1024
PHRASES_PER_LANGUAGE = 2000
WINDOW_WORDS = 10
WINDOW_SLOP = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given holdout fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(7, 2)
    model = LanguageModel.train(docs_df.where(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by its URL, falling back to rules for its aliases."""
    rules = build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = simhash.near_duplicates(docs_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def measure_vector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the index's recall against exact search, for ids divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    exact_counts_df = exact_link_counts(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), MIN_COSINE
    )
    return exact_counts_df.join(
        group_similar_vectors(spark, data_dir), "vec_id"
    ).selectExpr(
        "count(*) AS n_queries",
        "sum(n_exact) AS n_exact",
        "sum(n_links) AS n_found",
        "try_divide(sum(n_links), sum(n_exact)) AS recall",
    )


def export_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document."""
    encoder = DocumentEncoder(vocabulary_path("word_bpe_49k.json"), end_id=2)
    token_files = TokenFiles(spark, output_dir or scratch_folder(spark, "tokens").path)
    token_files.write(read_table(spark, data_dir, "documents"), encoder)
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, with a digest of the pattern-matched spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on four of five folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    prediction = LanguageIdentifier.train(docs_df.where(~is_held_out)).identify("text")
    predictions_df = docs_df.select("doc_id", prediction.alias("verdict"))
    return predictions_df.select("doc_id", is_held_out.alias("held_out"), "verdict.*")


def sample_segmentations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Encode each document with BPE merge dropout and check that its ids decode to its text."""
    codec = PieceCodec(spark, vocabulary_path("piece_bpe_32k.model"))
    encoded = codec.encode_and_verify("text", "doc_id", MERGE_DROPOUT, seed).alias(
        "encoded"
    )
    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select("doc_id", encoded).selectExpr(
        "doc_id",
        "encoded.ids",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.round_trip",
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's paragraph fingerprint, to store and compare with later versions."""
    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select(
        "doc_id", paragraph_sketch.fingerprint("text").alias("fingerprint")
    )


def compute_edit_similarity(versions_df: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to ``edited`` and, as a baseline, to ``next_text``.

    ``fingerprint`` and ``edited_fingerprint`` have the standard size. ``peeled_fingerprint`` and
    ``peeled_edited_fingerprint`` have as many ``cells`` as were needed to decode the changes, and
    always reproduce ``near_edited``. Null text is treated as empty, every row is processed
    regardless of its ``doc_id``, other columns are ignored, and empty input gives empty output.
    """
    comparison = paragraph_sketch.compare_versions(
        "text", "edited", others=["next_text"]
    )
    return versions_df.select(
        "doc_id", "text", "edited", comparison.alias("edit")
    ).selectExpr(
        "doc_id",
        "bigint(length(coalesce(text, ''))) AS n_chars",
        "sha2(coalesce(edited, ''), 256) AS edited_sha256",
        "edit.old_fingerprint AS fingerprint",
        "edit.new_fingerprint AS edited_fingerprint",
        "edit.likeness AS near_edited",
        "edit.others[0] AS near_next",
        "size(edit.removed) AS n_removed",
        "size(edit.added) AS n_added",
        "edit.cells",
        "coalesce(edit.old_enlarged, edit.old_fingerprint) AS peeled_fingerprint",
        "coalesce(edit.new_enlarged, edit.new_fingerprint) AS peeled_edited_fingerprint",
    )


def pack_training_documents(docs_df: DataFrame) -> DataFrame:
    """Pack documents using the training vocabulary and sequence length."""
    encoder = DocumentEncoder(vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return packing.pack(docs_df, encoder, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position of each document chunk."""
    return pack_training_documents(read_table(spark, data_dir, "documents")).drop("ids")


def rank_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's frequent phrases by word co-occurrence relative to chance."""
    scored_df = collocations.find_collocations(read_table(spark, data_dir, "documents"))
    return collocations.top_collocations(scored_df, PHRASES_PER_LANGUAGE)


def build_training_triples(embeddings_df: DataFrame) -> DataFrame:
    """Find positives and hard negatives for the vectors whose id is divisible by 100."""
    return find_hard_negatives(embeddings_df, col("vec_id") % 100 == 0)


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) training triples from the labelled embeddings."""
    return build_training_triples(read_table(spark, data_dir, "embeddings"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: match counts and a digest of the matched item ids."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    matches = index.search(
        read_table(spark, data_dir, "benchmark"), WINDOW_WORDS, WINDOW_SLOP
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    return matches.by_document().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )
