"""Reports on revenue by review score and on agreement between reviewers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ranking import exact_median, number_rows
from reelmart.plans.marts import films_with_totals

BAND_WIDTH = 10


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("score_percent").between(0, 100))


def compute_mean_scores(scores: DataFrame) -> DataFrame:
    """Compute each film's ``mean_score``, ignoring scores outside the 0-100 range."""
    return (
        _filter_valid_scores(scores)
        .groupBy("movie_id")
        .agg(F.avg("score_percent").alias("mean_score"))
    )


def get_latest_scores(scores: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Return the most recently inserted valid (0-100) ``score`` per film and reviewer name."""
    reviewer_names = reviewers.selectExpr("id AS reviewer_id", "reviewer")
    joined = _filter_valid_scores(scores).join(reviewer_names, "reviewer_id")
    return joined.groupBy("movie_id", "reviewer").agg(
        F.max_by("score_percent", "id").alias("score")
    )


def aggregate_revenue_by_band(
    scores: DataFrame, reviewers: DataFrame, movies: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute film count, total and exact median revenue per reviewer and ten-point score band."""
    score = F.col("score")
    band = F.least(score - score % BAND_WIDTH, F.lit(100 - BAND_WIDTH)).cast("int")
    banded = (
        get_latest_scores(scores, reviewers)
        .join(films_with_totals(facts, movies.select("id")), "movie_id")
        .select("reviewer", band.alias("score_band"), "revenue")
    )
    group_columns = ["reviewer", "score_band"]
    return (
        number_rows(banded, group_columns, ["revenue"])
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("films"),
            F.sum("revenue").alias("total_revenue"),
            exact_median("revenue").alias("median_revenue"),
        )
    )


def compute_reviewer_agreement(scores: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Compute score differences and correlation per reviewer pair, over the films both scored.

    A film has at most one score per reviewer here, so the reviewer count bounds the join fan-out.
    """
    latest_scores = get_latest_scores(scores, reviewers)
    pairs = latest_scores.toDF("movie_id", "reviewer_a", "a").join(
        latest_scores.toDF("movie_id", "reviewer_b", "b"), "movie_id"
    )
    a, b = F.col("a"), F.col("b")

    def scaled_cov(x: Column, y: Column) -> Column:
        """Return n^2 times the covariance, using integer math so constant scores give exactly 0."""
        count, sum_x = (
            total.cast("decimal(18,0)") for total in (F.count("*"), F.sum(x))
        )
        return (count * F.sum(x * y) - sum_x * F.sum(y)).cast("double")

    return (
        pairs.filter("reviewer_a < reviewer_b")
        .groupBy("reviewer_a", "reviewer_b")
        .agg(
            F.count("*").alias("films"),
            F.avg(a - b).alias("mean_difference"),
            F.avg(F.abs(a - b)).alias("mean_absolute_difference"),
            F.try_divide(
                scaled_cov(a, b), F.sqrt(scaled_cov(a, a) * scaled_cov(b, b))
            ).alias("correlation"),
        )
    )
