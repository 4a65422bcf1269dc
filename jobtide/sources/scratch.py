"""Intermediate tables written to shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobtide.errors import JobtideError
from jobtide.sources.files import Folder, TemporaryFolder


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Make a temporary folder inside the shared folder named by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise JobtideError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return TemporaryFolder(spark, checkpoint_dir or tempfile.gettempdir(), purpose)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads the result.

    This truncates lineage like a checkpoint. Using Parquet also enables column pruning downstream
    and gives the optimizer size statistics.
    """
    spark = rows.sparkSession
    path = f"{(folder or scratch_folder(spark, 'step')).path}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
