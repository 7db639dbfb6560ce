"""Validate approximate aggregates and models against exact results and holdout films."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.models import film_revenue, genres, ridge, run_curves
from reelmart.operators import clustering
from reelmart.queries import analytics, analytics_sql, quality, quality_sql
from reelmart.sources.inputs import read_inputs
from tests.support import as_dict, assert_same_rows, collect_rows, run_sql

BEFORE_ALL_FILMS = date(1800, 1, 1)


@pytest.fixture(params=["large", "awkward"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    exact = dict(run_sql(any_dir, analytics_sql.SORTED_GENRE_REVENUES)[1])
    estimated = collect_rows(analytics.approx_revenue_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in estimated} == {
        g: len(v) for g, v in exact.items()
    }
    for genre, size, *estimates in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(exact[genre], value) + 1
            max_rank = bisect_right(exact[genre], value)
            tolerance = 0.001 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_approx_distinct_titles_are_within_tolerance(spark, any_dir):
    exact = {
        row[:3]: row[3]
        for row in run_sql(any_dir, quality_sql.EXACT_DISTINCT_TITLES)[1]
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(quality.approx_distinct_titles(spark, any_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_factor_effects_solve_the_normal_equations(spark, any_dir):
    films = run_sql(any_dir, analytics_sql.FILM_FEATURES)[1]
    features = [
        {("intercept", "intercept"), ("rated", rated), ("release_month", month)}
        | {("genre", genre) for genre in genres or []}
        for _, genres, rated, month in films
    ]
    feature_names = sorted(
        name for name in set().union(*features) if name[1] is not None
    )
    design = np.array(
        [[name in film for name in feature_names] for film in features], dtype=float
    )
    penalty = np.diag([float(factor != "intercept") for factor, _ in feature_names])
    exact = np.linalg.solve(
        design.T @ design + penalty, design.T @ [film[0] for film in films]
    )

    fitted = sorted(map(tuple, analytics.fit_factor_effects(spark, any_dir).collect()))
    assert [row[:3] for row in fitted] == [
        (*name, n) for name, n in zip(feature_names, design.sum(0))
    ]
    assert [row[3] for row in fitted] == pytest.approx(exact, abs=1e-3)


@pytest.mark.parametrize(
    "films, revenue", [(1, "7"), (30, "1234567"), (5000, "1 + id * id")]
)
def test_factor_effects_when_each_film_has_its_own_genre(spark, films, revenue):
    movies = spark.range(films).selectExpr(
        "id",
        "array(string(id)) AS genre",
        "string(NULL) AS rated",
        "date(NULL) AS release_date_id",
    )
    facts = spark.range(films).selectExpr("id AS movie_id", f"{revenue} AS revenue")
    log_revenues = {
        str(movie_id): math.log(total) for movie_id, total in facts.collect()
    }
    mean = np.mean(list(log_revenues.values()))
    expected = {
        "intercept": mean,
        **{genre: (y - mean) / 2 for genre, y in log_revenues.items()},
    }
    effects = as_dict(
        film_revenue.estimate_factor_effects(facts, movies), "label", "effect"
    )
    assert effects == pytest.approx(expected, abs=1e-3)


def test_revenue_predictions_outperform_mean_baseline(spark, large_dir):
    films = run_sql(large_dir, analytics_sql.LOG_REVENUES)[1]
    predictions = collect_rows(analytics.predict_film_revenue(spark, large_dir))
    assert_same_rows(
        [row[:2] for row in predictions], [film[:2] for film in films if not film[2]]
    )
    actual, predicted = np.array([row[1:] for row in predictions]).T
    train_mean = np.mean([film[1] for film in films if film[2]])
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(
        actual - train_mean
    )


def test_forecasts_outperform_first_fortnight_baseline(spark, large_dir):
    forecasts = collect_rows(analytics.forecast_run_revenue(spark, large_dir))
    expected = run_sql(large_dir, analytics_sql.HOLDOUT_FORTNIGHT_REVENUES)[1]
    assert_same_rows([row[:3] for row in forecasts], expected)
    baseline, actual, forecast = np.log([row[1:] for row in forecasts]).T
    assert np.abs(forecast - actual).mean() <= 0.5 * np.abs(baseline - actual).mean()


def test_predictions_have_no_target_leakage(spark, small_dir):
    table_names = ("fact_revenues", "dim_movies", "dim_reviews_results")
    facts, movies, scores = read_inputs(spark, small_dir, *table_names)
    cutoff = analytics.TRAIN_BEFORE
    openings = facts.groupBy("movie_id").agg(F.min("date_id").alias("opened"))
    releases = movies.selectExpr("id AS movie_id", "release_date_id")
    is_holdout_target = (F.least("opened", "release_date_id") >= F.lit(cutoff)) & (
        F.datediff("date_id", "opened") >= 14
    )
    perturbed = facts.join(openings, "movie_id").join(releases, "movie_id")
    perturbed = perturbed.withColumn(
        "revenue", F.col("revenue") * F.when(is_holdout_target, 3).otherwise(1)
    )

    def get_predictions(facts_df) -> tuple[dict, dict]:
        totals = film_revenue.predict_log_revenue(facts_df, movies, scores, cutoff)
        forecasts = run_curves.forecast_second_fortnight(facts_df, movies, cutoff)
        return (
            as_dict(totals, "title", "predicted_log_revenue"),
            as_dict(forecasts, "title", "forecast_revenue"),
        )

    for expected, actual in zip(get_predictions(facts), get_predictions(perturbed)):
        assert expected and actual == pytest.approx(expected, rel=1e-6)


def test_genre_predictions_outperform_majority_class_baseline(spark, large_dir):
    films = run_sql(large_dir, analytics_sql.KNOWN_GENRES)[1]
    predictions = collect_rows(analytics.infer_missing_genre(spark, large_dir))
    assert_same_rows(
        [row[:2] for row in predictions], [film[:2] for film in films if not film[2]]
    )
    label_counts = Counter(genre for _, genre, is_training in films if is_training)
    assert {predicted for _, _, predicted in predictions} <= set(label_counts)
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    assert (
        np.mean(actual == predicted)
        >= np.mean(actual == label_counts.most_common(1)[0][0]) + 0.3
    )


def test_predicts_genre_from_single_training_film_without_tokens(spark):
    movies = spark.createDataFrame(
        [
            ("old", ["Drama"], date(2000, 1, 1), "!"),
            ("new", None, None, "Unheard-of words."),
        ],
        "title string, genre array<string>, release_date_id date, plot string",
    )
    assert collect_rows(genres.predict_main_genres(movies, date(2021, 1, 1))) == [
        ("new", None, "Drama")
    ]


@pytest.mark.parametrize(
    "query",
    [
        analytics.predict_film_revenue,
        analytics.forecast_run_revenue,
        analytics.infer_missing_genre,
    ],
)
def test_predictions_are_null_only_without_training_films(spark, awkward_dir, query):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]
    assert predictions and all(
        isinstance(value, str) or math.isfinite(value) for value in predictions
    )
    assert {
        row[-1] for row in query(spark, awkward_dir, BEFORE_ALL_FILMS).collect()
    } == {None}


def test_fit_warns_when_max_iterations_reached(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="not converged"):
        analytics.predict_film_revenue(spark, small_dir)
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 0)
    with pytest.warns(RuntimeWarning, match="not settled"):
        analytics.cluster_run_shapes(spark, small_dir)


def test_run_shapes_form_three_compact_clusters(spark, large_dir):
    rows = collect_rows(analytics.cluster_run_shapes(spark, large_dir))
    assert_same_rows(
        [row[:5] for row in rows], run_sql(large_dir, analytics_sql.WEEK_SHARES)[1]
    )
    shares = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] - 1 for row in rows])
    centroids = np.array(
        [shares[labels == cluster_id].mean(0) for cluster_id in range(3)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(2)
    assert centroids[0, 0] > centroids[1, 0] > centroids[2, 0]
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.99
    assert (
        squared_distances.min(1).sum() <= 0.4 * ((shares - shares.mean(0)) ** 2).sum()
    )
