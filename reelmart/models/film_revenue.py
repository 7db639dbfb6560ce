"""Regression models of a film's log total revenue on its attributes."""

from datetime import date

from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models.ridge import fit_ridge
from reelmart.plans.marts import films_with_totals
from reelmart.reports.reviews import compute_mean_scores
from reelmart.runtime.scratch import materialize

INTERCEPT = "intercept"
EFFECT_PENALTY = 1.0
PREDICTION_PENALTY = 8.0
MAX_VOCABULARY_SIZE = 2**30
# Feature hashing bounds the model size regardless of the number of distinct names.
NUM_FEATURES = 2**16
PREDICTION_TOLERANCE = 1e-4

# Categorical features: each factor maps to a SQL expression for its array of labels.
EXPLANATORY_FEATURES = {
    "genre": "genre",
    "rated": "array(rated)",
    "release_month": "array(monthname(release_date_id))",
}
PREDICTION_FEATURES = {
    **EXPLANATORY_FEATURES,
    "main_genre": "slice(genre, 1, 1)",
    "lead_actor": "slice(actors, 1, 1)",
    "actor": "actors",
    "director": "directors",
    "writer": "writers",
    "is_reviewed": "array(mean_score IS NOT NULL)",
    "score_above": "filter(sequence(30, 90, 5), level -> mean_score > level)",
}


def _categorical_features(factor_exprs: dict[str, str]) -> Column:
    """Build an array of a film's distinct features, formatted as ``factor=label``."""
    feature_exprs = (
        f"transform(coalesce({labels_expr}, array()), label -> concat('{factor}=', label))"
        for factor, labels_expr in factor_exprs.items()
    )
    return F.expr(
        f"array_distinct(array_compact(concat({', '.join(feature_exprs)})))"
    ).alias("traits")


def _films_with_log_revenue(facts: DataFrame, movies: DataFrame) -> DataFrame:
    films = films_with_totals(facts, movies).filter("revenue > 0")
    return films.withColumn("log_revenue", F.log("revenue"))


def estimate_factor_effects(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the partial effect of each genre, age rating and release month on log revenue."""
    # Every film has the intercept feature. It gets no weight, as the model's own intercept is
    # not penalized.
    with_intercept = {**EXPLANATORY_FEATURES, INTERCEPT: f"array('{INTERCEPT}')"}
    films = _films_with_log_revenue(facts, movies).select(
        _categorical_features(with_intercept), "log_revenue"
    )
    films = materialize(films, "film-traits")
    features = (
        films.select(F.explode("traits").alias("trait"))
        .groupBy("trait")
        .agg(F.count("*").alias("films"))
        .withColumns({"traits": F.array("trait"), "parts": F.split("trait", "=", 2)})
        .selectExpr("parts[0] AS factor", "parts[1] AS label", "films", "traits")
    )
    if films.isEmpty():
        return features.drop("traits").withColumn("effect", F.lit(0.0))

    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=MAX_VOCABULARY_SIZE
    )
    cv_model = vectorizer.fit(films)
    model = fit_ridge(
        cv_model.transform(films), "log_revenue", EFFECT_PENALTY, tolerance=1e-10
    )
    baseline = F.when(F.col("factor") == INTERCEPT, 0.0).otherwise(model.intercept)
    effect = (F.col("prediction") - baseline).alias("effect")
    return model.transform(cv_model.transform(features)).select(
        "factor", "label", "films", effect
    )


def predict_log_revenue(
    facts: DataFrame, movies: DataFrame, scores: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on films released before ``cutoff_date`` and predict log revenue for later releases.

    The model is a ridge regression on genres, cast, crew, rating, release month and review scores.
    """
    films = (
        _films_with_log_revenue(facts, movies.filter("release_date_id IS NOT NULL"))
        .join(compute_mean_scores(scores), "movie_id", "left")
        .select(
            "title",
            "release_date_id",
            "log_revenue",
            _categorical_features(PREDICTION_FEATURES),
        )
    )
    films = materialize(films, "film-traits")
    is_before_cutoff = F.col("release_date_id") < F.lit(cutoff_date)
    train_df = films.filter(is_before_cutoff)
    test_df = films.filter(~is_before_cutoff)

    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
        )
        train_features = hashing_tf.transform(train_df)
        model = fit_ridge(
            train_features, "log_revenue", PREDICTION_PENALTY, PREDICTION_TOLERANCE
        )
        predictions = model.transform(hashing_tf.transform(test_df))
    return predictions.selectExpr(
        "title",
        "log_revenue AS actual_log_revenue",
        "prediction AS predicted_log_revenue",
    )
