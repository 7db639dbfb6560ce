"""Helpers for building test inputs and comparing job output with expected results."""

import json
import math
import os
import time
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.runtime.files import Draft
from reelmart.schemas import INPUT_TABLES


def wait_until(condition, seconds: float = 120) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.2)


def run_with_interruptions(job, max_attempts: int = 40) -> int:
    """Interrupt and restart a job after each directory commit; return the interruption count."""
    original_publish_as = Draft.publish_as

    def publish_and_interrupt(draft, name):
        original_publish_as(draft, name)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "publish_as", publish_and_interrupt)
        for num_interruptions in range(max_attempts):
            try:
                job()
                return num_interruptions
            except (InterruptedError, StreamingQueryException) as error:
                assert "stopped for the test" in str(error)
    raise AssertionError("the job doesn't come to an end")


def create_df(spark, rows: list[tuple], schema: str):
    """Create a single-partition DataFrame from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted by their non-float values."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


def as_dict(df, key_column: str, value_column: str) -> dict:
    rows = collect_rows(df, key_column, value_column)
    assert len(dict(rows)) == len(rows), f"{key_column} is not unique"
    return dict(rows)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return tuple(
        (is_null, type(value).__name__, value) for is_null, value in non_floats
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    unexpected = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)

    def is_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10)
        return a == b

    rows_match = len(unexpected) == len(missing) and all(
        all(map(is_close, actual_row, expected_row))
        for actual_row, expected_row in zip(unexpected, missing)
    )
    assert (
        rows_match
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
