"""Incremental validation of the append-only event log, parsing each payload only once.

Log files are immutable, so their violation counts are stored per file and reused. Each run scans
only unchecked files and drops the counts of files that are no longer in the log, for example after
a rewrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtide.functions.expressions import aliased_columns
from jobtide.operators import constraints
from jobtide.sources.files import escape_glob
from jobtide.sources.store import TableStore, Transaction
from jobtide.sources.tables import FEED_EVENTS

CHECKED_FILES = "checked_log_files"
LOG_CHECKS = "log_checks"

_FILE_METADATA_COLUMNS = {
    "file_path": "_metadata.file_path",
    "file_size": "_metadata.file_size",
    "modified_at": "_metadata.file_modification_time",
    # Changing the rules invalidates the stored counts.
    "rules_digest": f"'{constraints.EVENT_RULES_DIGEST}'",
}


def check_log_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per rule across the whole log, parsing only unchecked events."""
    store = TableStore(spark, output_dir).starting_from(data_dir, FEED_EVENTS)
    with store.transaction() as tables:
        checks = constraints.verify_log(
            tables.read(FEED_EVENTS.name), count_by_file(tables)
        )
        return tables.replace(LOG_CHECKS, checks)


def count_by_file(tables: Transaction) -> DataFrame:
    """Update ``checked_log_files`` with each file's row count and violation count per rule.

    ``checked_in`` is the commit that scanned the file. Only the file listing is held in memory.
    """
    spark = tables.spark
    join_keys = list(_FILE_METADATA_COLUMNS)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(tables.paths(FEED_EVENTS.name)).select(
        "path", *aliased_columns(**_FILE_METADATA_COLUMNS)
    )
    previous_counts = (
        tables.read(CHECKED_FILES) if CHECKED_FILES in tables.table_names else None
    )
    new_files = (
        files
        if previous_counts is None
        else files.join(previous_counts, join_keys, "left_anti")
    )

    paths = map(escape_glob, new_files.select("path").toArrow()["path"].to_pylist())
    events = (
        spark.read.schema(FEED_EVENTS.schema)
        .parquet(*paths)
        .select("*", *aliased_columns(**_FILE_METADATA_COLUMNS))
    )
    counts = (
        new_files.join(
            constraints.count_event_faults(events, join_keys), join_keys, "left"
        )
        .drop("path")
        .fillna(0)
        .withColumn("checked_in", lit(tables.version).cast("long"))
    )
    if previous_counts is not None:
        retained_counts = previous_counts.join(files, join_keys, "left_semi")
        counts = counts.unionByName(retained_counts, allowMissingColumns=True).select(
            *counts.columns
        )
    return tables.replace(CHECKED_FILES, counts)
