"""Models of revenue over a film's theatrical run."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models.ridge import fit_ridge
from reelmart.operators.clustering import fit_clusters
from reelmart.plans.runs import (
    aggregate_daily_revenue,
    with_run_day_and_week,
    with_titles,
)
from reelmart.runtime.scratch import materialize

MIN_DECAY_DAYS = 7
# A slope above this is too flat to have a half-life.
FLAT_SLOPE = -1e-6
FORECAST_PENALTY = 1.0
SHAPE_WEEKS = 4
SHAPE_CLUSTERS = 3


def _revenue_in_weeks(*weeks: int) -> Column:
    return F.when(F.col("week").isin(*weeks), F.col("revenue"))


def fit_decay_curves(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each film's log daily revenue and compute its half-life."""
    x, y = F.unix_date("date_id"), F.log("revenue")
    slope = F.when(F.min("revenue") == F.max("revenue"), 0.0).otherwise(
        F.regr_slope(y, x)
    )
    fits = (
        aggregate_daily_revenue(facts)
        .filter("revenue > 0")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("days_used"),
            (F.avg(y) - slope * (F.avg(x) - F.min(x))).alias("intercept"),
            slope.alias("slope"),
        )
        .filter(F.col("days_used") >= MIN_DECAY_DAYS)
    )
    half_life = F.when(F.col("slope") < FLAT_SLOPE, math.log(2) / -F.col("slope"))
    return with_titles(fits.withColumn("half_life_days", half_life), movies).drop(
        "movie_id"
    )


def forecast_second_fortnight(
    facts: DataFrame, movies: DataFrame, cutoff_date: date
) -> DataFrame:
    """Forecast revenue in weeks three and four for films opening on or after ``cutoff_date``.

    The model is trained on earlier films, using the drop from week one to week two as a predictor.
    The drop is measured on mean log revenue, which is robust to a single misreported day.
    """
    week1_mean_log, week2_mean_log = (
        F.avg(F.log(_revenue_in_weeks(week))) for week in (0, 1)
    )
    early_mean_log = F.avg(F.log(_revenue_in_weeks(0, 1)))
    early_revenue = F.sum(_revenue_in_weeks(0, 1))
    later_revenue = F.sum(_revenue_in_weeks(2, 3))
    features = F.array(
        F.zeroifnull(week2_mean_log - week1_mean_log),
        F.log(early_revenue) - early_mean_log,
    )
    runs = (
        with_run_day_and_week(aggregate_daily_revenue(facts))
        .groupBy("movie_id")
        .agg(
            (F.min("date_id") < F.lit(cutoff_date)).alias("is_earlier"),
            early_revenue.alias("early_revenue"),
            later_revenue.alias("later_revenue"),
            features.alias("signals"),
        )
        .filter("early_revenue > 0 AND later_revenue > 0")
    )
    runs = materialize(with_titles(runs, movies), "fortnights").withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "log_ratio": F.log(F.col("later_revenue") / F.col("early_revenue")),
        }
    )
    train_df = runs.filter("is_earlier")
    test_df = runs.filter("NOT is_earlier")

    if train_df.isEmpty():
        forecast = F.lit(None).cast("double")
    else:
        test_df = fit_ridge(train_df, "log_ratio", FORECAST_PENALTY).transform(test_df)
        forecast = F.col("early_revenue") * F.exp("prediction")
    return test_df.select(
        "title", "early_revenue", "later_revenue", forecast.alias("forecast_revenue")
    )


def cluster_revenue_curves(
    facts: DataFrame, movies: DataFrame, num_clusters: int = SHAPE_CLUSTERS
) -> DataFrame:
    """Cluster films by revenue share in each of weeks 1-4; cluster 1 is the most front-loaded."""
    weekly_revenue = F.array(
        *(F.zeroifnull(F.sum(_revenue_in_weeks(week))) for week in range(SHAPE_WEEKS))
    )
    opening_weeks = (
        with_run_day_and_week(aggregate_daily_revenue(facts))
        .filter(F.col("week") < SHAPE_WEEKS)
        .groupBy("movie_id")
        .agg(weekly_revenue.alias("weeks"), F.sum("revenue").alias("total"))
        .filter("array_min(weeks) > 0")
    )
    share_cols = [f"share_{week + 1}" for week in range(SHAPE_WEEKS)]
    share_exprs = (
        f"weeks[{week}] / total AS {name}" for week, name in enumerate(share_cols)
    )
    curves = materialize(
        with_titles(opening_weeks, movies).selectExpr("title", *share_exprs),
        "run-shapes",
    )
    return curves.withColumn(
        "cluster_no", fit_clusters(curves, share_cols, num_clusters)
    )
