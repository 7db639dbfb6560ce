"""Genre classification from film plots."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import NOT_AVAILABLE
from reelmart.runtime.caching import cached

# Feature hashing bounds the model size regardless of the vocabulary size.
NUM_FEATURES = 2**16
# Most features are zero in most genres, so the smoothing pseudocount must be small.
SMOOTHING = 0.01


def predict_main_genres(movies: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on plots of films released before ``cutoff_date``; predict main genres for the rest.

    The model is complement naive Bayes over all plot words, which is robust to class imbalance.
    """
    words = F.regexp_extract_all(F.lower("plot"), F.lit(r"[\p{L}\p{N}]+"), 0)
    films = movies.filter(F.col("plot") != NOT_AVAILABLE).select(
        "title",
        F.get("genre", 0).alias("known_genre"),
        "release_date_id",
        words.alias("words"),
    )
    is_before_cutoff = (F.col("release_date_id") < F.lit(cutoff_date)).eqNullSafe(True)
    is_training = is_before_cutoff & F.isnotnull("known_genre")
    test_df = films.filter(~is_training)

    with cached(
        films.filter(is_training).select("known_genre", "words"), eager=False
    ) as train_df:
        if train_df.isEmpty():
            return test_df.selectExpr(
                "title", "known_genre", "string(NULL) AS predicted_genre"
            )
        stages = [
            StringIndexer(inputCol="known_genre", outputCol="label"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(modelType="complement", smoothing=SMOOTHING),
        ]
        indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages

    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels
    )
    predictions = decoder.transform(classifier.transform(hashing_tf.transform(test_df)))
    return predictions.select("title", "known_genre", "predicted_genre")
