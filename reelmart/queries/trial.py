"""Helpers for running warehouse jobs in scratch space without modifying the input data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from reelmart.runtime.caching import run_concurrently
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.sources.inputs import InputTables
from reelmart.sources.replay import iter_period_filters, compute_period_boundaries
from reelmart.sources.tables import AppendTable, Commit, stage_concurrently
from reelmart.streaming.consumer import MicroBatchConsumer
from reelmart.streaming.landing import store_detail_files
from reelmart.warehouse import Warehouse

REPLAY_PERIODS = 3


def create_scratch_warehouse(inputs: InputTables, *table_names: str) -> Warehouse:
    """Create a warehouse in scratch space, initialized from the named input tables."""
    root = create_scratch_folder(inputs.spark, "warehouse").path
    return Warehouse.adopt(inputs.spark, root, inputs.paths(*table_names))


def land_detail_archive(inputs: InputTables, warehouse: Warehouse) -> None:
    """Ingest all archived JSON files into the raw details table, keeping their arrival times."""
    archive = inputs["movie_detail_files"].withColumnRenamed(
        "arrived_at", "stg_created_date"
    )
    store_detail_files(warehouse, archive, "archive")


def replay(
    history: Mapping[AppendTable, DataFrame],
    time_column: str,
    upstream: MicroBatchConsumer,
    downstream: MicroBatchConsumer | None = None,
    num_periods: int = REPLAY_PERIODS,
) -> None:
    """Append each table's history one period at a time, restarting ``upstream`` after each.

    If given, ``downstream`` consumes the upstream output and runs concurrently, one period behind.
    """
    spark = upstream.warehouse.spark

    def stage_period(name: str, period_filter: Column) -> Commit:
        tasks = (
            partial(t.draft, name, df.filter(period_filter))
            for t, df in history.items()
        )
        return stage_concurrently(spark, *tasks)

    boundaries = compute_period_boundaries(
        list(history.values()), time_column, num_periods
    )
    tasks = (
        partial(stage_period, *period)
        for period in iter_period_filters(time_column, boundaries)
    )
    for period_index, commit in enumerate(run_concurrently(spark, *tasks)):
        commit()
        consumers = (
            [upstream, downstream] if downstream and period_index else [upstream]
        )
        run_concurrently(spark, *(consumer.catch_up for consumer in consumers))
    if downstream:
        downstream.catch_up()
