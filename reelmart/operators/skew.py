"""Joins on skewed keys, where one key may account for much of the table.

There are two salting strategies. ``salted_join`` detects hot keys up front and suits a one-off
join of a large table to a dimension. ``join_by_salt_bucket`` and ``with_group_aggregates`` skip
the detection pass at the cost of an extra shuffle of the keys, and suit iterative jobs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.runtime.session import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.02
# Keeps the sketch's count error within 0.1% of the total row count.
MAX_TRACKED_VALUES = 4096
SALTS_PER_PARTITION = 4
# At this cap, a key with a third of all rows puts about 0.1% of all rows in each salt bucket.
MAX_SALT_BUCKETS = 256
_MASK_BITS = 64
_SALT_BUCKET_COLUMN = "_lane"


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = HOT_KEY_THRESHOLD
) -> list[list]:
    """Return up to ``1 / support`` values per column, including all above that frequency."""
    return list(df.freqItems(list(columns), support).first())


def find_hot_keys(df: DataFrame, column: str) -> dict:
    """Map each value with at least ``HOT_KEY_THRESHOLD`` of the rows to its estimated frequency."""
    top_k = F.expr(
        f"approx_top_k(`{column}`, {math.ceil(1 / HOT_KEY_THRESHOLD)}, {MAX_TRACKED_VALUES})"
    )
    total, counts = df.agg(F.count("*"), top_k).first()
    frequencies = {value: count / total for value, count in counts if value is not None}
    return {
        value: freq for value, freq in frequencies.items() if freq >= HOT_KEY_THRESHOLD
    }


def salt_counts(df: DataFrame, column: str) -> Column:
    """Return the number of salts per value: proportional to frequency for hot keys, else 1."""
    total_salts = get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION
    hot_key_cases = (
        F.when(F.col(column) == value, math.ceil(freq * total_salts))
        for value, freq in find_hot_keys(df, column).items()
    )
    return F.coalesce(*hot_key_cases, F.lit(1)).cast("long")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot values of ``on[0]`` across partitions.

    Only lookup rows for hot keys are replicated, and the hash of ``spread_by`` determines each
    row's salt. Milder skew is left to adaptive query execution.
    """
    num_salts = salt_counts(df, on[0])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _with_salt_bucket(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = min(
        get_shuffle_partitions(df.sparkSession) * SALTS_PER_PARTITION, MAX_SALT_BUCKETS
    )
    return df.withColumn(
        _SALT_BUCKET_COLUMN,
        F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("short"),
    )


def join_by_salt_bucket(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join to a lookup with few rows per key, salting every key.

    Rows are hashed into salt buckets by ``spread_by``, and each lookup row is replicated only to
    the buckets containing its key. A single-row key needs one copy; a hot key spans many tasks.
    """
    salted = _with_salt_bucket(df, spread_by)
    key_buckets = salted.groupBy(key).agg(
        F.collect_set(_SALT_BUCKET_COLUMN).alias(_SALT_BUCKET_COLUMN)
    )
    replicated = lookup.join(key_buckets, key).withColumn(
        _SALT_BUCKET_COLUMN, F.explode(_SALT_BUCKET_COLUMN)
    )
    return salted.join(replicated, [key, _SALT_BUCKET_COLUMN], how).drop(
        _SALT_BUCKET_COLUMN
    )


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, having: str, /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    This acts like a window over ``key`` without shuffling a whole group into one task.
    """
    salted = _with_salt_bucket(df, spread_by)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = salted.groupBy(key).agg(
        F.collect_set(_SALT_BUCKET_COLUMN).alias(_SALT_BUCKET_COLUMN), *agg_exprs
    )
    replicated = groups.filter(having).withColumn(
        _SALT_BUCKET_COLUMN, F.explode(_SALT_BUCKET_COLUMN)
    )
    return salted.join(replicated, [key, _SALT_BUCKET_COLUMN]).drop(_SALT_BUCKET_COLUMN)


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Return all rows with a duplicate key, without shuffling a hot key into one task."""
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_MASK_BITS)))
    stats = salted.groupBy(*key).agg(
        F.count("*").alias("rows"),
        F.expr("bit_or(shiftleft(1L, _salt))").alias("salts"),
    )
    used_salts = (
        f"filter(sequence(0, {_MASK_BITS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    duplicates = stats.filter("rows > 1").select(
        *key, F.explode(F.expr(used_salts)).alias("_salt")
    )
    return salted.join(duplicates, [*key, "_salt"], "left_semi").drop("_salt")
