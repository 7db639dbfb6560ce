"""Deduplication that keeps the latest record per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per partition. Sorting this many revenue rows takes about 100 MB.
ROWS_PER_SHARE = 400_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return one row per key: the one with the greatest ``order_by`` values.

    Spark also applies the rank filter before the shuffle, so even a hot key shuffles only one
    row from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in order_by))
    ranked = df.withColumn("_recency", F.row_number().over(window))
    return ranked.filter("_recency = 1").drop("_recency")


def latest_per_key_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], together: str
) -> DataFrame:
    """Apply ``latest_per_key`` to a full table, scaling the partition count with the row count.

    Rows are counted eagerly, so ``df`` should be cheap to read. Large inputs are repartitioned by
    the key column ``together``, so a later window over that column needs no extra shuffle. Hot
    values with more than ``ROWS_PER_SHARE`` rows are deduplicated before repartitioning.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_SHARE)
    if num_partitions > 1:
        key_hash = F.xxhash64(together)
        # Safe to collect: there are fewer hot keys than partitions.
        hot_keys = (
            df.groupBy(key_hash)
            .count()
            .filter(F.col("count") > ROWS_PER_SHARE)
            .collect()
        )
        if hot_keys:
            is_hot_key = key_hash.isin([value for value, _ in hot_keys])
            deduplicated = latest_per_key(df.filter(is_hot_key), keys, order_by)
            df = df.filter(~is_hot_key).unionByName(deduplicated)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(max(num_partitions, parallelism), together)
    return latest_per_key(df, keys, order_by)


def version_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack non-key columns into a struct, ``order_by`` first, so ``max`` picks the latest."""
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    return F.struct(*order_by, *other_columns)
