"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.session import configure_warehouse
from reelmart.schemas import INPUT_TABLES


class InputTables:
    """A data directory with one ``<table>.parquet`` file or subdirectory per input table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_warehouse(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> dict[str, str]:
        return {table: self.path(table) for table in tables}

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the named input tables from a data directory, in the order given."""
    inputs = InputTables(spark, data_dir)
    return [inputs[table] for table in tables]
