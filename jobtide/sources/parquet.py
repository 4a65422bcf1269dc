"""Parquet layouts for efficient key lookups, using built-in Spark and Parquet features.

Bloom filters let a scan filtered by a key list skip row groups that contain none of the keys.
For larger key sets, bucketing lets a join shuffle only the keys and not the stored rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.functions.expressions import literal

# Costs about six bytes per key. Probing 10,000 absent keys has a 1% chance of any false positive.
_BLOOM_FILTER_FPP = 1e-6
_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 20_000,
    "parquet.bloom.filter.max.bytes": 128 << 10,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def build_bloom_filter_options(columns: Sequence[str]) -> dict[str, object]:
    """Build writer options for small row groups with a Bloom filter on each of ``columns``."""
    options = dict(_ROW_GROUP_OPTIONS) if columns else {}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.fpp#{column}"] = _BLOOM_FILTER_FPP
    return options


def write_buckets(
    rows: DataFrame, path: str, key: str, buckets: int, **options: object
) -> None:
    """Write a new bucketed directory. Each task writes one sorted file per bucket it has rows for."""
    with _temp_catalog_table(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=path, **options)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read :func:`write_buckets` output as a bucketed table, so joins on ``key`` do not shuffle it."""
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {literal(path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = f"jobtide_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
