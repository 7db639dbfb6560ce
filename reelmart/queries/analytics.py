"""Reports and models for analyzing box-office performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import film_revenue, genres, run_curves
from reelmart.reports import box_office, reviews, sketches
from reelmart.runtime.scratch import materialize
from reelmart.sources.inputs import InputTables, read_inputs

# Models are trained on films before this cutoff date and applied to the rest.
TRAIN_BEFORE = date(2021, 1, 1)

_FILM_TABLES = ("fact_revenues", "dim_movies")
_SCORE_TABLES = ("dim_reviews_results", "dim_movies_reviewers")


def denormalize_star(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the facts as one wide table with film, distributor and review columns."""
    tables = read_inputs(
        spark, data_dir, *_FILM_TABLES, "dim_distributors", "dim_reviews_results"
    )
    return materialize(box_office.wide_facts(*tables), "wide-facts", path)


def distributor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distributor's monthly revenue, market share and rank."""
    tables = read_inputs(spark, data_dir, "fact_revenues", "dim_distributors")
    return box_office.market_shares(*tables)


def weekly_box_office_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all films by revenue for each Friday-to-Thursday week."""
    return box_office.weekly_chart(*read_inputs(spark, data_dir, *_FILM_TABLES))


def film_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each film's opening week, peak day, widest release and total-to-opening ratio."""
    return box_office.run_summaries(*read_inputs(spark, data_dir, *_FILM_TABLES))


def top_titles_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-grossing films for each genre and release year."""
    return box_office.top_titles(*read_inputs(spark, data_dir, *_FILM_TABLES))


def genre_rating_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube revenue by genre, age rating and release year, counting each film once per subtotal."""
    return box_office.revenue_cube(*read_inputs(spark, data_dir, *_FILM_TABLES))


def director_actor_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for each director-actor pair."""
    return box_office.aggregate_director_actor_revenue(
        *read_inputs(spark, data_dir, *_FILM_TABLES)
    )


def actor_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's centrality in the co-star graph."""
    return box_office.compute_actor_centrality(
        InputTables(spark, data_dir)["dim_movies"]
    )


def revenue_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film revenue by reviewer and score band."""
    tables = read_inputs(spark, data_dir, *_SCORE_TABLES, "dim_movies", "fact_revenues")
    return reviews.aggregate_revenue_by_band(*tables)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score differences and correlation for each pair of reviewers."""
    return reviews.compute_reviewer_agreement(
        *read_inputs(spark, data_dir, *_SCORE_TABLES)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily revenue for each genre."""
    return sketches.estimate_revenue_quantiles(
        *read_inputs(spark, data_dir, *_FILM_TABLES)
    )


def fit_revenue_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decay rate and half-life of each film's daily revenue."""
    return run_curves.fit_decay_curves(*read_inputs(spark, data_dir, *_FILM_TABLES))


def fit_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additive effects of genre, age rating and release month on log revenue."""
    return film_revenue.estimate_factor_effects(
        *read_inputs(spark, data_dir, *_FILM_TABLES)
    )


def predict_film_revenue(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict holdout films' log revenue from their attributes and return it with the actuals."""
    tables = read_inputs(spark, data_dir, *_FILM_TABLES, "dim_reviews_results")
    return film_revenue.predict_log_revenue(*tables, train_before)


def forecast_run_revenue(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast holdout films' week 3-4 revenue from weeks 1-2 and return it with the actuals."""
    return run_curves.forecast_second_fortnight(
        *read_inputs(spark, data_dir, *_FILM_TABLES), train_before
    )


def infer_missing_genre(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the main genre from the plot for each film outside the training set."""
    return genres.predict_main_genres(
        InputTables(spark, data_dir)["dim_movies"], train_before
    )


def cluster_run_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films by revenue curve into front-loaded, steady and slow-building runs."""
    return run_curves.cluster_revenue_curves(
        *read_inputs(spark, data_dir, *_FILM_TABLES)
    )
