"""Queries that ingest the archived CSV and JSON files and report on the load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.queries.trial import replay, create_scratch_warehouse
from reelmart.reports import feed_files
from reelmart.sources.inputs import InputTables
from reelmart.sources.replay import FileReplay, iter_period_filters
from reelmart.streaming.landing import detail_landing, revenue_landing
from reelmart.streaming.monitors import FeedHealth
from reelmart.warehouse import Warehouse

SECOND_LOAD_FROM = datetime(2024, 7, 1)


def _land_revenue_files(spark: SparkSession, data_dir: str) -> Warehouse:
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    file_replay = FileReplay(inputs["revenue_files"], warehouse.root / "inbox/revenues")
    file_replay.deliver("archive")
    revenue_landing(warehouse, file_replay.feed).catch_up()
    return warehouse


def ingest_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revenue CSV files from a directory and return the raw table with lineage."""
    return _land_revenue_files(spark, data_dir).raw_revenues.read()


def log_rejected_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revenue CSV files and return the rejected records with their rejection reasons."""
    return _land_revenue_files(spark, data_dir).rejected_revenues.read()


def load_detail_files(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = SECOND_LOAD_FROM,
    remove_loaded: bool = False,
) -> DataFrame:
    """Load the film JSON files in two on-demand runs and return the raw details table.

    If ``remove_loaded`` is set, replayed files are removed from the landing directory once loaded.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    file_replay = FileReplay(
        inputs["movie_detail_files"], warehouse.root / "inbox/details"
    )
    for run, (name, in_period) in enumerate(
        iter_period_filters("arrived_at", [second_load_from]), 1
    ):
        delivery = file_replay.deliver(name, in_period)
        detail_landing(warehouse, file_replay.feed, load_run=run).catch_up()
        if remove_loaded:
            delivery.withdraw()
    return warehouse.raw_details.read()


def recent_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue records rejected within 15 minutes of the latest file arrival."""
    return feed_files.get_recent_rejects(InputTables(spark, data_dir)["revenue_files"])


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected record counts and the first error location per revenue file."""
    return feed_files.summarize_file_loads(
        InputTables(spark, data_dir)["revenue_files"]
    )


def profile_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each JSON key in the film documents to detect schema drift in the lookup service."""
    return feed_files.profile_document_keys(
        InputTables(spark, data_dir)["movie_detail_files"]
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the revenue files and return file, record and reject counts per 15-minute window."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    files = warehouse.append_table("inbox/revenue_files", schemas.FILE_ARCHIVE)
    monitor = FeedHealth(warehouse)
    replay(
        {files: inputs["revenue_files"]}, "arrived_at", monitor.consumer(files.stream())
    )
    return monitor.figures()
