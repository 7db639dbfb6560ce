"""Read and write Parquet directories using Spark's native bucketing.

Spark only supports bucketing through its catalog, so each call temporarily registers the
directory as an external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.files import Folder


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Bucketing:
    key: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write one file per bucket to an empty directory."""
        writer = (
            self.deal(df)
            .write.bucketBy(self.count, *self.key)
            .option("path", folder.uri())
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet")

    def read(self, parent: Folder, subdirs: Sequence[str], schema: str) -> DataFrame:
        """Read bucketed subdirectories as a single table, with one task per bucket."""
        spark = parent.spark
        key_columns = ", ".join(self.key)
        glob = f"{parent.uri()}/{{{','.join(subdirs)}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet "
                f"CLUSTERED BY ({key_columns}) INTO {self.count} BUCKETS LOCATION '{glob}'"
            )
            return spark.table(table_name)
