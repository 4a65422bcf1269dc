"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from jobtide.llm import jobs, secret_scan, simhash
from jobtide.llm.language_id import LanguageIdentifier
from jobtide.sources.scratch import materialize, scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus labels and drop texts that match no language.

    Null texts and texts without letters are also dropped. Unlabelled documents are classified like
    any other, and duplicate rows get the same result.
    """
    return LanguageIdentifier.train(docs).drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null and blank texts form one group, null ids sort last, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present, preserving all rows and nulls."""
    redacted_df = secret_scan.redact_secrets(docs)
    with_length_df = redacted_df.withColumn("n_chars", length("text").cast("long"))
    return with_length_df if "n_chars" in docs.columns else redacted_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    Null or empty text encodes to just the EOS token. Rows with null or duplicate ids are packed too.
    """
    return jobs.pack_training_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        # Packing materializes its own chunks, so its result does not depend on the scratch tables.
        return last_stage(spark, docs, sf_dir)
