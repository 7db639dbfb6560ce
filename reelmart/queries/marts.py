"""Queries that build, rank and refresh the revenue marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import split_list
from reelmart.functions.times import timestamp_ntz_literal
from reelmart.plans.documents import latest_document_fields
from reelmart.plans.marts import (
    ALL_FACTORS,
    DEFAULT_RANKING_SIZE,
    FULLY_RANKED_FACTORS,
    RELEASE_FACTORS,
    TOP_RANKED_FACTORS,
    build_marts,
    factor_named,
    rank_labels,
    top_labels,
)
from reelmart.plans.revenues import latest_revenues
from reelmart.queries.trial import replay, create_scratch_warehouse
from reelmart.sources.inputs import InputTables, read_inputs
from reelmart.streaming.marts import (
    mart_refresh,
    read_views,
    rebuild_marts,
    replace_marts,
)
from reelmart.streaming.star import build_star_consumer

FIRST_BUILD_BEFORE = datetime(2022, 1, 1)


def _required_tables(factors: Sequence[str] = ALL_FACTORS) -> list[str]:
    """Return the source tables needed to build the marts for the given factors."""
    date_tables = ["dim_dates"] if set(factors) & set(RELEASE_FACTORS) else []
    return ["fact_revenues", "dim_movies", *date_tables]


def _build_marts_from_inputs(
    spark: SparkSession, data_dir: str, factors: Sequence[str]
) -> DataFrame:
    return build_marts(
        *read_inputs(spark, data_dir, *_required_tables(factors)), factors=factors
    )


def _publish(spark: SparkSession, data_dir: str, factors: Sequence[str]) -> None:
    rebuild_marts(
        create_scratch_warehouse(
            InputTables(spark, data_dir), *_required_tables(factors)
        ),
        factors,
    )


def _published_mart(spark: SparkSession, data_dir: str, factor: str) -> DataFrame:
    _publish(spark, data_dir, [factor])
    return spark.table(factor_named(factor).view).drop("build_number")


def actors_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by actor."""
    return _published_mart(spark, data_dir, "actor")


def country_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by production country."""
    return _published_mart(spark, data_dir, "country")


def director_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by director."""
    return _published_mart(spark, data_dir, "director")


def genre_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by genre."""
    return _published_mart(spark, data_dir, "genre")


def writer_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by writer."""
    return _published_mart(spark, data_dir, "writer")


def movies_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by title."""
    return _published_mart(spark, data_dir, "title")


def per_month_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish mean daily revenue by calendar month of release."""
    return _published_mart(spark, data_dir, "release_month")


def per_year_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish mean daily revenue by release year."""
    return _published_mart(spark, data_dir, "release_year")


def per_rated_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish total revenue by age rating."""
    return _published_mart(spark, data_dir, "rated")


def publish_revenue_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish all nine marts in one pass over the star schema, and read their views."""
    _publish(spark, data_dir, ALL_FACTORS)
    return read_views(spark)


def rebuild_chosen_marts(
    spark: SparkSession,
    data_dir: str,
    first_build_before: datetime = FIRST_BUILD_BEFORE,
    chosen: Sequence[str] = ("genre", "release_year"),
) -> DataFrame:
    """Publish all marts from pre-cutoff facts, rebuild ``chosen`` from all facts, and read the views."""
    warehouse = create_scratch_warehouse(
        InputTables(spark, data_dir), *_required_tables()
    )
    initial_facts = warehouse.facts.read().filter(
        F.col("created_date") < timestamp_ntz_literal(first_build_before)
    )
    marts = build_marts(initial_facts, warehouse.movies.read(), warehouse.dates.read())
    replace_marts(warehouse, marts, ALL_FACTORS)
    for factor in chosen:
        rebuild_marts(warehouse, [factor])
    return read_views(spark, columns=["build_number", "total_revenue"])


def rank_top_factors(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[str] = TOP_RANKED_FACTORS,
    size: int = DEFAULT_RANKING_SIZE,
) -> DataFrame:
    """Return the top actors, countries, directors, genres, writers and titles by revenue."""
    return top_labels(_build_marts_from_inputs(spark, data_dir, factors), size)


def rank_month_year_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all release months, release years and age ratings by revenue."""
    return rank_labels(_build_marts_from_inputs(spark, data_dir, FULLY_RANKED_FACTORS))


def top_genres_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-grossing genres from raw revenues and JSON files, bypassing the star schema."""
    raw_revenues, detail_files = read_inputs(
        spark, data_dir, "raw_revenues_per_day", "movie_detail_files"
    )
    facts = latest_revenues(raw_revenues).selectExpr("title AS movie_id", "revenue")
    movies = latest_document_fields(detail_files, genre="Genre").select(
        F.col("title").alias("id"), split_list(F.col("genre")).alias("genre")
    )
    ranking = top_labels(build_marts(facts, movies, factors=["genre"]))
    return ranking.selectExpr("rank", "label AS genre", "total_revenue")


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revenue changes through the fact table into the marts, and read their views."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, *_required_tables())
    history = {warehouse.revenue_changes: inputs["revenue_changes"]}
    fact_consumer = build_star_consumer(warehouse, "facts_without_dates")
    replay(history, "refreshed_at", fact_consumer, mart_refresh(warehouse))
    return read_views(spark)


def stream_mart_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream detail changes into the film dimension and reattribute mart revenue to the new labels."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "dim_movies", "fact_revenues")
    factors = [name for name in ALL_FACTORS if name not in ("title", *RELEASE_FACTORS)]
    history = {warehouse.detail_changes: inputs["detail_changes"]}
    replay(
        history,
        "refreshed_at",
        build_star_consumer(warehouse, "films"),
        mart_refresh(warehouse, factors),
    )
    return read_views(spark, factors)
