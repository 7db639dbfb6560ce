"""Surrogate key lookups and referential integrity checks for a star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_key_lookup(dimension: DataFrame, on: str, id_alias: str) -> DataFrame:
    """Map each natural key to its surrogate id, using the lowest id for duplicate keys."""
    return dimension.groupBy(on).agg(F.min("id").alias(id_alias))


def lookup_keys(
    df: DataFrame, dimension: DataFrame, on: str, id_alias: str
) -> DataFrame:
    """Add the dimension's surrogate id for the natural key ``on``, or null if unmatched."""
    # AQE splits a skewed partition only if both sides are shuffled for the join itself. The extra
    # join key stops a dimension that is too large to broadcast from reusing its own shuffle.
    sides = df, build_key_lookup(dimension, on, id_alias)
    left, right = (side.withColumn("_hash", F.hash(on)) for side in sides)
    return left.join(right, [on, "_hash"], "left").drop("_hash")


def lookup_dates(df: DataFrame, dates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set dates in ``columns`` to null if they are missing from the date dimension."""
    # The broadcast size is bounded: ten thousand years have fewer than four million days.
    calendar = F.broadcast(dates.select("date_value").distinct())
    for column in columns:
        known_dates = calendar.toDF("_known_date")
        df = df.join(known_dates, F.col(column) == F.col("_known_date"), "left")
        df = df.withColumn(column, F.col("_known_date")).drop("_known_date")
    return df


def find_missing_keys(
    source: DataFrame, reference: DataFrame, on: str, limit: int | None = None
) -> DataFrame:
    """Return the distinct non-null keys of ``source`` that are missing from ``reference``.

    With a limit, the smallest keys are returned. A limit of 0 or None means no limit.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    # Unlike an anti join, partial aggregation reduces hot keys on both sides before the shuffle.
    tagged_keys = source.select(on, F.lit(False).alias("_known")).unionByName(
        reference.select(on, F.lit(True).alias("_known"))
    )
    keys = tagged_keys.dropna().groupBy(on).agg(F.max("_known").alias("_known"))
    missing = keys.filter("NOT _known").select(on)
    return missing.orderBy(on).limit(limit) if limit else missing


def replay_orphans(
    candidates: DataFrame, latest: Column, parents: DataFrame, on: str
) -> DataFrame:
    """Match new and pending records to their parents and flag them as ready or still pending.

    ``candidates`` has one row per key, with its pending version in ``stored``. ``latest`` is the
    effective version, or null if none remains. The result has its fields, the columns of
    ``parents`` (which must be unique by ``on``) and three flags: ``is_ready`` (parent found),
    ``waits`` (parent missing) and ``moves`` (the key's pending row must be written or deleted).
    """
    matched = candidates.withColumn("_winner", latest).join(
        parents.withColumn("_has_parent", F.lit(True)), on, "left"
    )
    is_pending = "_winner IS NOT NULL AND _has_parent IS NULL"
    return matched.selectExpr(
        "* EXCEPT (stored, _winner, _has_parent)",
        "_winner.*",
        "_winner IS NOT NULL AND _has_parent IS NOT NULL AS is_ready",
        f"{is_pending} AS waits",
        f"if({is_pending}, NOT _winner <=> stored, stored IS NOT NULL) AS moves",
    )
