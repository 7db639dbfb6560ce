"""Roll back a period of faulty revenue loads from staging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import Clock, timestamp_ntz_literal, utc_now
from reelmart.operators.changes import deduplicate_batch
from reelmart.operators.sieve import prefilter_by_keys
from reelmart.plans.revenues import RECORD_KEY, RECORD_ORDER, RECORD_VALUES
from reelmart.streaming.staging import (
    is_withdrawn,
    loaded_during,
    revenue_staging,
    staged_revenues,
)
from reelmart.warehouse import Warehouse

_KEY_COLUMNS = list(RECORD_KEY)


def _make_rollback_tag(start: datetime, end: datetime) -> str:
    return f"rollback-{start:%Y%m%d%H%M%S%f}-{end:%Y%m%d%H%M%S%f}"


def _pack_row_image(df: DataFrame, name: str, *columns: str) -> DataFrame:
    return df.select(*_KEY_COLUMNS, F.struct(*columns).alias(name))


def roll_back(
    warehouse: Warehouse, start: datetime, end: datetime, clock: Clock = utc_now
) -> None:
    """Recompute staging without the rows loaded from ``start`` up to ``end``.

    Those rows are archived in ``withdrawn_revenues``, and later refreshes also exclude the period.
    Change feed consumers receive deletes and update pairs. Each step is an idempotent write under
    the period's tag, so an interrupted rollback can be completed by rerunning it.
    """
    if start >= end:
        raise ValueError(f"the period from {start} to {end} is empty")
    tag = _make_rollback_tag(start, end)
    staging = warehouse.revenues
    revenue_staging(warehouse, clock).catch_up()
    raw = warehouse.raw_revenues.read()

    period = warehouse.spark.range(1, numPartitions=1).select(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    warehouse.withdrawn_periods.write(tag, period.toDF("start", "end"))
    is_newly_withdrawn = loaded_during(start, end) & ~is_withdrawn(
        warehouse, before=tag
    )
    warehouse.withdrawn_revenues.write(tag, raw.filter(is_newly_withdrawn))

    withdrawn = warehouse.withdrawn_revenues.written_by(tag).select(*_KEY_COLUMNS)
    keys = withdrawn.distinct()
    remaining = prefilter_by_keys(raw.filter(~is_withdrawn(warehouse)), withdrawn)
    latest = keys.join(
        deduplicate_batch(remaining, _KEY_COLUMNS, RECORD_ORDER), _KEY_COLUMNS, "left"
    )
    staging.write(tag, latest.select("*", "new.*"), delete_when=F.isnull("new"))

    value_columns = (*RECORD_VALUES, "stg_created_date")
    old_images = _pack_row_image(
        staging.having(keys, before=tag), "old", *value_columns
    )
    images = old_images.join(
        _pack_row_image(staging.written_by(tag), "new", *value_columns),
        _KEY_COLUMNS,
        "left",
    )
    commit = staged_revenues(warehouse).draft_changes(images, tag, clock())
    commit()


def get_rollback_outcomes(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Return each pre-rollback record's current values and outcome: kept, reverted or removed."""
    old_images = _pack_row_image(
        warehouse.revenues.read(before=_make_rollback_tag(start, end)),
        "old",
        *RECORD_VALUES,
    )
    images = old_images.join(
        _pack_row_image(warehouse.revenues.read(), "new", *RECORD_VALUES),
        _KEY_COLUMNS,
        "left",
    )
    outcome = "CASE WHEN new IS NULL THEN 'removed' WHEN new = old THEN 'kept' ELSE 'reverted' END"
    return images.selectExpr(*_KEY_COLUMNS, "new.*", f"{outcome} AS outcome")
