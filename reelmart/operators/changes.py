"""Change data capture (CDC) operators.

A change row is a table row plus ``change_action`` (``INSERT`` or ``DELETE``) and ``is_update``.
An update is a pair: a delete of the old image and an insert of the new one, both flagged as an
update. Changes are derived from before/after *images*: one row per key with the structs ``old``
and ``new``, either of which is null where the key did not exist.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.latest import version_struct

INSERT = "INSERT"
DELETE = "DELETE"


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Return inserts and the after-images of updates."""
    return changes.filter(F.col("change_action") == INSERT)


def change_sign() -> Column:
    """Return +1 for inserts and -1 for deletes, to convert changes into additive deltas."""
    action = F.col("change_action")
    return F.when(action == INSERT, 1).when(action == DELETE, -1).otherwise(0)


def images_to_changes(images: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    """Convert images to change rows, emitting updates only where any of ``compare_cols`` differ."""
    old, new = F.col("old"), F.col("new")
    is_update = old.isNotNull() & new.isNotNull()
    before, after = (
        F.struct(*(f"{side}.{name}" for name in compare_cols))
        for side in ("old", "new")
    )
    passthrough_cols = [
        column for column in images.columns if column not in ("old", "new")
    ]
    change_pair = F.array(
        F.struct(old.alias("image"), F.lit(DELETE).alias("change_action")),
        F.struct(new.alias("image"), F.lit(INSERT).alias("change_action")),
    )
    return (
        images.filter(~(is_update & (before == after)))
        .select(*passthrough_cols, is_update.alias("is_update"), F.inline(change_pair))
        .filter("image IS NOT NULL")
        .select(*passthrough_cols, "image.*", "change_action", "is_update")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change rows between two snapshots of a keyed table."""
    value_cols = [column for column in after.columns if column not in keys]
    old = before.select(*keys, F.struct(*value_cols).alias("old"))
    new = after.select(*keys, F.struct(*value_cols).alias("new"))
    return images_to_changes(old.join(new, list(keys), "full_outer"), value_cols)


def build_change_images(
    history: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_existing: Column,
) -> DataFrame:
    """Return each key's latest version among ``is_existing`` rows (``old``) and all (``new``)."""
    version = version_struct(history, keys, order_by)
    return history.groupBy(*keys).agg(
        F.max(F.when(is_existing, version)).alias("old"), F.max(version).alias("new")
    )


def deduplicate_batch(
    batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest version as ``new`` and its row count as ``versions_seen``."""
    return batch.groupBy(*keys).agg(
        F.max(version_struct(batch, keys, order_by)).alias("new"),
        F.count("*").alias("versions_seen"),
    )


def refresh_latest(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build images from ``deduplicate_batch`` output joined to each key's ``stored`` row.

    An incoming record older than the stored row counts toward ``versions_seen`` but does not
    replace it, so the result is independent of row order and batching.
    """
    stored_cols = (f"stored.{name}" for name in updates.schema["new"].dataType.names)
    old = F.when(F.isnotnull("stored"), F.struct(*stored_cols))
    return updates.select(
        *keys,
        old.alias("old"),
        F.greatest(old, "new").alias("new"),
        (F.col("versions_seen") + F.zeroifnull("stored.versions_seen")).alias(
            "versions_seen"
        ),
    )


def net_changes(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Collapse changes from many refreshes, ordered by ``sequence_col``, to their net effect."""
    # DELETE sorts before INSERT, which is also their order within one refresh.
    event = F.struct(
        sequence_col, "change_action", F.struct(*value_cols).alias("image")
    )
    first_and_last = (
        changes.filter(F.col("change_action").isin(INSERT, DELETE))
        .groupBy(*keys)
        .agg(F.min(event).alias("first"), F.max(event).alias("last"))
    )
    images = first_and_last.select(
        *keys,
        F.when(F.col("first.change_action") == DELETE, F.col("first.image")).alias(
            "old"
        ),
        F.when(F.col("last.change_action") == INSERT, F.col("last.image")).alias("new"),
    )
    return images_to_changes(images, value_cols)
