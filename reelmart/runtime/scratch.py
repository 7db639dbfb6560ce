"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.files import Folder
from reelmart.runtime.memory import release_native_memory


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary_child(purpose)


def materialize(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to ``path`` (scratch storage by default) and read it back.

    This truncates lineage, prevents recomputation and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = path or (create_scratch_folder(spark, purpose) / "rows").path
    df.write.parquet(path)
    release_native_memory(spark)
    return spark.read.schema(df.schema).parquet(path)
