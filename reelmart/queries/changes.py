"""Queries that derive, compact and deliver change data capture (CDC) feeds."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.times import timestamp_ntz_literal
from reelmart.operators.changes import (
    images_to_changes,
    build_change_images,
    net_changes,
)
from reelmart.plans.documents import DOCUMENT_KEY, DOCUMENT_ORDER, flatten_documents
from reelmart.plans.revenues import RECORD_KEY, RECORD_ORDER, RECORD_VALUES
from reelmart.queries.trial import replay, create_scratch_warehouse
from reelmart.runtime.caching import run_concurrently
from reelmart.runtime.scratch import materialize
from reelmart.sources.inputs import InputTables
from reelmart.sources.replay import iter_period_filters
from reelmart.streaming.orphans import RevenueRouter
from reelmart.streaming.subscriptions import Subscription

LAST_REFRESH = datetime(2024, 7, 1)
SECOND_DELIVERY_FROM = datetime(2023, 4, 1)

_ACTION_COLUMNS = ("change_action", "is_update")


def revenue_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_REFRESH,
    path: str | None = None,
) -> DataFrame:
    """Write and return changes to the latest revenues from rows landed at or after ``since``."""
    raw = InputTables(spark, data_dir)["raw_revenues_per_day"]
    images = build_change_images(
        raw,
        RECORD_KEY,
        RECORD_ORDER,
        F.col("stg_created_date") < timestamp_ntz_literal(since),
    )
    changes = images_to_changes(images, RECORD_VALUES).select(
        *RECORD_KEY, *RECORD_VALUES, *_ACTION_COLUMNS
    )
    return materialize(changes, "revenue-changes", path)


def detail_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_REFRESH,
    path: str | None = None,
) -> DataFrame:
    """Write and return changes to the latest documents from files received at or after ``since``.

    ``content_changed`` distinguishes edited documents from those refetched unchanged.
    """
    documents = flatten_documents(InputTables(spark, data_dir)["movie_detail_files"])
    is_before_refresh = F.col("arrived_at") < timestamp_ntz_literal(since)
    images = build_change_images(
        documents, DOCUMENT_KEY, DOCUMENT_ORDER, is_before_refresh
    )
    images = images.withColumn(
        "content_changed", F.expr("NOT old.response <=> new.response")
    )
    changes = materialize(
        images_to_changes(images, ["source_name"]), "detail-changes", path
    )
    return changes.select(
        "title",
        "source_name",
        "source_modified_date",
        *_ACTION_COLUMNS,
        "content_changed",
    )


def net_unread_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all unread revenue changes into net changes for a lagging consumer."""
    changes = InputTables(spark, data_dir)["revenue_changes"]
    return net_changes(changes, RECORD_KEY, RECORD_VALUES, "refreshed_at")


def _simulate_consumer_failure(subscription: Subscription) -> None:
    def fail_batch(changes: DataFrame) -> None:
        raise InterruptedError(
            f"subscriber {subscription.name} is stopped for the drill"
        )

    with suppress(StreamingQueryException):
        subscription.pull(fail_batch)


def stream_change_consumers(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Simulate healthy, lagging and failing subscribers, which must all get the same changes.

    Returns each subscriber's receipts per refresh, including which of two deliveries they followed.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    changes = inputs["revenue_changes"]
    subscriptions = [
        Subscription(warehouse, name) for name in ("facts", "dates", "distributors")
    ]
    healthy, _, failing = subscriptions
    (first_batch, in_first_batch), (second_batch, in_second_batch) = (
        iter_period_filters("refreshed_at", [second_delivery_from])
    )

    warehouse.revenue_changes.write(first_batch, changes.filter(in_first_batch))
    run_concurrently(spark, healthy.pull, lambda: _simulate_consumer_failure(failing))
    warehouse.revenue_changes.write(second_batch, changes.filter(in_second_batch))
    run_concurrently(spark, *(subscription.pull for subscription in subscriptions))
    return reduce(
        DataFrame.union, (subscription.receipts() for subscription in subscriptions)
    )


def stream_orphan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both change tables and report which revenues were deferred for a missing film."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "dim_movies")
    router = RevenueRouter(warehouse)
    history = {
        warehouse.revenue_changes: inputs["revenue_changes"],
        warehouse.detail_changes: inputs["detail_changes"],
    }
    replay(history, "refreshed_at", router.consumer())
    return router.statuses()
