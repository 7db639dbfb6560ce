"""Merges into tables with a surrogate ``id``, a ``created_date`` and an ``updated_date``.

A merge returns only the rows to write, so its output grows with the source, not the target.
New ids are greater than ``max_id``. A *matched* source is left-joined to the target: it has one
row per matching target row, with that row's columns in the struct ``stored``, or a single row
with a null ``stored`` if there is no match.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.times import EPOCH, timestamp_ntz_literal
from reelmart.operators.latest import latest_per_key
from reelmart.runtime.session import get_shuffle_partitions

BUCKETS_PER_PARTITION = 4
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within the partition.
_ROWS_PER_PARTITION = 2**33


def last_id(target: DataFrame) -> Column:
    """Return the maximum id as a scalar subquery, or 0 for an empty table."""
    return target.agg(F.zeroifnull(F.max("id"))).scalar()


def get_max_id(target: DataFrame) -> int:
    """Eagerly compute the maximum id, or 0 for an empty table."""
    return target.agg(F.zeroifnull(F.max("id"))).first()[0]


def assign_ids(df: DataFrame, keys: Sequence[str], max_id: Column) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``max_id``. Keys must be distinct.

    Keys are hashed into *n* buckets, and bucket *i* takes every *n*-th id from offset *i*. This
    avoids a single-partition window and keeps ids deterministic across task retries. Gaps in the
    ids are bounded by the imbalance between buckets.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession) * BUCKETS_PER_PARTITION
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    return df.withColumn("id", max_id + 1 + bucket + row_index * num_buckets)


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    run_at: datetime,
    max_id: Column | None = None,
) -> DataFrame:
    """Return one new row for each distinct non-null ``source`` key missing from ``target``."""
    missing = source.select(*on).dropna().distinct().join(target, list(on), "left_anti")
    now = timestamp_ntz_literal(run_at)
    new_rows = missing.withColumns({"created_date": now, "updated_date": now})
    return assign_ids(new_rows, on, last_id(target) if max_id is None else max_id)


def upsert(
    matched: DataFrame,
    on: Sequence[str],
    num_buckets: int,
    run_at: datetime,
    max_id: Column,
    update_condition: Column | None = None,
) -> DataFrame:
    """Return the rows that a matched source inserts or updates in its target.

    A source row overwrites every match, nulls included, subject to ``update_condition``. Updated
    rows keep their id and creation time. Ids are generated per bucket, so input that is already
    bucketed the same way isn't shuffled. Duplicate source keys fail the job.
    """
    df = matched.repartition(num_buckets, *on)
    if update_condition is not None:
        df = df.filter(F.isnull("stored") | update_condition)
    stored_id = F.struct("stored.id")
    is_duplicate = (
        F.lag(stored_id).over(Window.partitionBy(*on).orderBy("stored.id")) == stored_id
    )
    # The window has sorted each bucket, so row indexes are deterministic across task retries.
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    new_id = max_id + 1 + F.spark_partition_id() + row_index * num_buckets
    error = F.raise_error(f"the source of a merge repeats a key of ({', '.join(on)})")
    audit_columns = {
        "id": F.when(F.col("_is_repeat"), error).otherwise(
            F.coalesce("stored.id", new_id)
        ),
        "created_date": F.coalesce(
            "stored.created_date", timestamp_ntz_literal(run_at)
        ),
        "updated_date": timestamp_ntz_literal(run_at),
    }
    return (
        df.withColumn("_is_repeat", is_duplicate)
        .withColumns(audit_columns)
        .drop("_is_repeat")
    )


def get_effective_changes(
    changes: DataFrame, keys: Sequence[str], time_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Reduce changes to the net change per key, given that only updates may overwrite.

    This is the latest update or, if the key has no updates, the earliest insert.
    """
    is_update = F.col("is_update")
    since_epoch = F.col(time_col) - timestamp_ntz_literal(EPOCH)
    precedence = F.when(is_update, since_epoch).otherwise(-since_epoch)
    return latest_per_key(changes, keys, [is_update, precedence, *then_by])


def supersedes(change: Column, stored: Column, time_col: str) -> Column:
    """Return whether ``change`` takes precedence over ``stored``, regardless of arrival order.

    Both are structs of ``is_update`` and the timestamp. ``stored`` is null for a pre-existing row
    with no recorded change.
    """
    is_later = ~stored["is_update"] | (change[time_col] >= stored[time_col])
    is_earlier_insert = ~stored["is_update"] & (change[time_col] < stored[time_col])
    return F.when(change["is_update"], stored.isNull() | is_later).otherwise(
        is_earlier_insert
    )


def add_stored_totals(matched: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the stored total to the matched delta for each of the ``measures``."""
    totals = {name: F.col(name) + F.zeroifnull(f"stored.{name}") for name in measures}
    return matched.withColumns(totals)
