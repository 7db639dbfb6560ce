"""Incremental loads of unprocessed changes into the star schema. Each job returns its updated table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.changes import diff_snapshots
from reelmart.operators.skew import salted_join
from reelmart.plans.films import (
    DATE_ROLES,
    FILM_ATTRIBUTES,
    changed_films,
    with_joined_lists,
)
from reelmart.plans.marts import film_totals
from reelmart.plans.star import resolve_dates, with_distributor, with_reviewer
from reelmart.queries.trial import land_detail_archive, replay, create_scratch_warehouse
from reelmart.repair import repair_star
from reelmart.reports.star_audits import summarize_pending_revenues
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import create_scratch_folder
from reelmart.sources.inputs import InputTables
from reelmart.streaming.staging import detail_staging, revenue_staging
from reelmart.streaming.star import load_latest_films, build_star_consumer
from reelmart.warehouse import CHANGE_TABLES, STAR_TABLES, Warehouse

# Use a fixed audit timestamp so that rerunning a load produces identical rows.
RUN_AT = datetime(2023, 7, 1)

_AUDIT_COLUMNS = ("created_date", "updated_date")
_FACT_COLUMNS = ("title", "date_id", "distributor", "revenue", "theaters_number")

# Existing tables that each load step depends on.
_TABLES_BY_STEP = {
    "dates": ("dim_dates",),
    "distributors": ("dim_distributors",),
    "reviewers": ("dim_movies_reviewers",),
    "quarantine": (),
    "films": ("dim_movies", "dim_dates"),
    "scores": ("dim_reviews_results", "dim_movies", "dim_movies_reviewers"),
    "facts": ("fact_revenues", "dim_movies", "dim_distributors", "dim_dates"),
    "star": STAR_TABLES,
}


def _load(spark: SparkSession, data_dir: str, part: str, run_at: datetime) -> Warehouse:
    warehouse = create_scratch_warehouse(
        InputTables(spark, data_dir), *_TABLES_BY_STEP[part], *CHANGE_TABLES
    )
    build_star_consumer(warehouse, part, lambda: run_at).catch_up()
    return warehouse


def load_dim_dates(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Insert new revenue, release, DVD and production-year dates into the date dimension."""
    return (
        _load(spark, data_dir, "dates", run_at)
        .dates.read()
        .select("id", "date_value", *_AUDIT_COLUMNS)
    )


def load_dim_distributors(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Insert new distributors into the distributor dimension."""
    distributors = _load(spark, data_dir, "distributors", run_at).distributors.read()
    return distributors.select("id", "distributor", *_AUDIT_COLUMNS)


def load_dim_reviewers(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Insert new rating sources into the reviewer dimension."""
    reviewers = _load(spark, data_dir, "reviewers", run_at).reviewers.read()
    return reviewers.select("id", "reviewer", *_AUDIT_COLUMNS)


def load_dim_movies(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Clean the changed documents and upsert them by title; arrays are returned joined by ``|``."""
    movies = with_joined_lists(_load(spark, data_dir, "films", run_at).movies.read())
    return movies.select("id", "title", *FILM_ATTRIBUTES, *_AUDIT_COLUMNS)


def film_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film dimension, which keeps no history (SCD Type 1), and return the snapshot diff."""
    movies = _load(spark, data_dir, "films", RUN_AT).movies
    before, after = (
        snapshot.drop(*_AUDIT_COLUMNS, "decided_by")
        for snapshot in (movies.opening_rows(), movies.read())
    )
    return with_joined_lists(diff_snapshots(before, after, ["id"])).drop("id")


def quarantine_bad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine changed documents that violate star schema constraints, listing each invalid column."""
    return (
        _load(spark, data_dir, "quarantine", RUN_AT).quarantine.read().drop("response")
    )


def resolve_movie_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each changed film's four dates in the existing date dimension, before any load."""
    inputs = InputTables(spark, data_dir)
    films = changed_films(inputs["detail_changes"].filter("title IS NOT NULL"))
    return resolve_dates(
        films.select("title", "refreshed_at", *DATE_ROLES), inputs["dim_dates"]
    )


def load_review_results(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert one percentage score per existing film and reviewer from the changed documents."""
    warehouse = _load(spark, data_dir, "scores", run_at)
    scores = with_reviewer(warehouse.scores.read(), warehouse.reviewers.read())
    return scores.select("id", "movie_id", "reviewer", "score_percent", *_AUDIT_COLUMNS)


def load_fact_revenues(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Upsert changed revenues by film and date, holding rows with no matching film as pending."""
    warehouse = _load(spark, data_dir, "facts", run_at)
    return with_distributor(
        warehouse.facts.read(), warehouse.distributors.read()
    ).select(
        "id",
        "movie_id",
        "date_id",
        "distributor",
        "revenue",
        "theaters_number",
        *_AUDIT_COLUMNS
    )


def load_star_schema(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Load all six star schema tables in dependency order, and return summary metrics per film."""
    warehouse = _load(spark, data_dir, "star", run_at)
    films = warehouse.movies.read().selectExpr("id AS movie_id", "title")
    existing_films = warehouse.movies.opening_rows().selectExpr(
        "id AS movie_id", "false AS is_new"
    )
    reviewer_counts = (
        with_reviewer(warehouse.scores.read(), warehouse.reviewers.read())
        .groupBy("movie_id")
        .agg(F.count_distinct("reviewer").alias("reviewer_count"))
    )
    for metrics in (
        existing_films,
        reviewer_counts,
        film_totals(warehouse.facts.read()),
    ):
        films = films.join(metrics, "movie_id", "left")
    return films.selectExpr(
        "title",
        "coalesce(is_new, true) AS is_new",
        "zeroifnull(reviewer_count) AS reviewer_count",
        "zeroifnull(fact_rows) AS fact_rows",
        "zeroifnull(revenue) AS total_revenue",
    )


def parked_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema, and return each title with pending revenue and the reason."""
    warehouse = _load(spark, data_dir, "star", RUN_AT)
    return summarize_pending_revenues(
        warehouse.parked_revenues.read(), warehouse.quarantine.read()
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both change tables into the star schema, and return all facts with a matching film."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *STAR_TABLES)
    history = {
        warehouse.revenue_changes: inputs["revenue_changes"],
        warehouse.detail_changes: inputs["detail_changes"],
    }
    replay(history, "refreshed_at", build_star_consumer(warehouse))
    titles = warehouse.movies.read().selectExpr("id AS movie_id", "title")
    facts = salted_join(warehouse.facts.read(), titles, ["movie_id"], spread_by="id")
    return with_distributor(facts, warehouse.distributors.read()).select(*_FACT_COLUMNS)


def stream_raw_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw revenues through staging into the star schema, and return the upserted facts."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *_TABLES_BY_STEP["facts"])
    land_detail_archive(inputs, warehouse)
    detail_staging(warehouse).catch_up()
    load_latest_films(warehouse, "latest-documents")

    history = {warehouse.raw_revenues: inputs["raw_revenues_per_day"]}
    fact_consumer = build_star_consumer(warehouse, "facts", over_staging=True)
    replay(history, "stg_created_date", revenue_staging(warehouse), fact_consumer)

    staged_keys = (
        warehouse.revenues.read()
        .selectExpr("title", "revenue_date AS date_id")
        .distinct()
    )
    staged_keys = staged_keys.join(
        warehouse.movies.read().selectExpr("title", "id AS movie_id"), "title"
    )
    facts = (
        warehouse.facts.read()
        .filter("decided_by IS NOT NULL")
        .join(staged_keys, warehouse.facts.key)
    )
    return with_distributor(facts, warehouse.distributors.read()).select(*_FACT_COLUMNS)


def repair_star_keys(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a copy of the star schema with all key violations fixed, and return each row's outcome."""
    inputs = InputTables(spark, data_dir)
    target = (
        Folder(spark, path) if path else create_scratch_folder(spark, "repaired-star")
    )
    return repair_star({table: inputs[table] for table in STAR_TABLES}, target, RUN_AT)
