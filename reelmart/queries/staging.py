"""Staging queries that deduplicate and clean revenue records and film documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.documents import latest_documents, with_document_fields
from reelmart.plans.films import (
    DATE_ROLES,
    FILM_ATTRIBUTES,
    clean_films,
    with_joined_lists,
)
from reelmart.plans.revenues import latest_revenues
from reelmart.plans.reviews import explode_ratings, normalize_scores
from reelmart.queries.trial import replay, create_scratch_warehouse
from reelmart.runtime.scratch import materialize
from reelmart.sources.inputs import InputTables
from reelmart.streaming.monitors import DailyTotals
from reelmart.streaming.rollback import roll_back, get_rollback_outcomes
from reelmart.streaming.staging import detail_staging, revenue_staging

FAULTY_PERIOD = datetime(2024, 3, 1), datetime(2024, 4, 1)

_FILE_COLUMNS = ("source_name", "source_modified_date")
_OUTPUT_FIELDS = {"full_title": "Title", "imdb_votes": "imdbVotes"}


def stage_latest_revenues(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the latest version of each revenue record to a staging table, and return it."""
    raw_revenues = InputTables(spark, data_dir)["raw_revenues_per_day"]
    return materialize(latest_revenues(raw_revenues), "staged-revenues", path)


def stage_latest_details(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the latest document for each title to a staging table, and return it."""
    documents = latest_documents(InputTables(spark, data_dir)["movie_detail_files"])
    staged = with_document_fields(documents, **_OUTPUT_FIELDS)
    staged = staged.withColumnRenamed("arrived_at", "stg_created_date")
    return materialize(staged, "staged-details", path).select(
        "title",
        *_FILE_COLUMNS,
        "array_position",
        "full_title",
        "imdb_votes",
        "response"
    )


def clean_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title's latest document into typed columns, with arrays joined by ``|``."""
    films = clean_films(
        latest_documents(InputTables(spark, data_dir)["movie_detail_files"])
    )
    details = with_joined_lists(films).select("title", *FILM_ATTRIBUTES, "imdb_votes")
    return details.withColumnsRenamed(
        {role: role.removesuffix("_id") for role in DATE_ROLES}
    )


def normalize_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every rating listed in the latest documents to a percentage."""
    films = clean_films(
        latest_documents(InputTables(spark, data_dir)["movie_detail_files"])
    )
    return normalize_scores(
        explode_ratings(films).select("title", "entry", "reviewer", "raw_value")
    )


def stream_latest_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw revenues into staging in arrival order, and return the staging table."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    history = {warehouse.raw_revenues: inputs["raw_revenues_per_day"]}
    replay(history, "stg_created_date", revenue_staging(warehouse))
    return warehouse.revenues.read().drop("stg_created_date")


def stream_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files into staging in arrival order, and return each title's latest document."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    detail_files = inputs["movie_detail_files"].select(
        *_FILE_COLUMNS,
        F.col("arrived_at").alias("stg_created_date"),
        F.col("file_text").alias("response")
    )
    raw_details = warehouse.raw_details.empty().unionByName(
        detail_files, allowMissingColumns=True
    )
    replay(
        {warehouse.raw_details: raw_details},
        "stg_created_date",
        detail_staging(warehouse),
    )
    staged = with_document_fields(warehouse.details.read(), **_OUTPUT_FIELDS)
    return staged.select(
        "title", *_FILE_COLUMNS, "full_title", "imdb_votes", "versions_seen"
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw revenues, and return the running totals per day and distributor."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    totals = DailyTotals(warehouse)
    history = {warehouse.raw_revenues: inputs["raw_revenues_per_day"]}
    replay(history, "stg_created_date", revenue_staging(warehouse), totals.consumer())
    return totals.table.read()


def roll_back_revenue_loads(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = FAULTY_PERIOD,
) -> DataFrame:
    """Stage all raw revenues, roll back the loads in ``period``, and return each record's outcome."""
    warehouse = create_scratch_warehouse(
        InputTables(spark, data_dir), "raw_revenues_per_day"
    )
    roll_back(warehouse, *period)
    return get_rollback_outcomes(warehouse, *period)
