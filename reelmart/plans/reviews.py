"""Normalization of film document ratings to one percentage score per film and reviewer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.scores import percent_score, ten_point_score

# The reviewer name assigned to a document's top-level ``imdbRating``.
DEFAULT_REVIEWER = "IMDb"
SCORE_KEY = ("title", "reviewer")


def explode_ratings(films: DataFrame) -> DataFrame:
    """Explode cleaned films' ratings into an ``entry`` index, ``reviewer`` and ``raw_value``."""
    exploded = films.select("*", F.posexplode("ratings").alias("entry", "_rating"))
    return exploded.withColumns(
        {"reviewer": F.col("_rating.Source"), "raw_value": F.col("_rating.Value")}
    ).drop("_rating")


def normalize_scores(ratings: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into ``score_percent`` (the stored value) and ``exact_percent``."""
    value = F.col("raw_value")
    return ratings.withColumns(
        {
            "score_percent": percent_score(value),
            "exact_percent": percent_score(value, exact=True),
        }
    )


def reviewer_score_pairs() -> Column:
    """Return an array of ``reviewer`` and ``score_percent`` structs for a cleaned film.

    The top-level IMDb rating comes last. Entries with a null reviewer or score are dropped.
    """

    def build_score(reviewer: Column, percent: Column) -> Column:
        return F.struct(reviewer.alias("reviewer"), percent.alias("score_percent"))

    listed_scores = F.transform(
        F.coalesce("ratings", F.array()),
        lambda rating: build_score(rating["Source"], percent_score(rating["Value"])),
    )
    imdb_score = build_score(
        F.lit(DEFAULT_REVIEWER), ten_point_score(F.col("imdb_rating"))
    )
    return F.filter(
        F.concat(listed_scores, F.array(imdb_score)),
        lambda score: score["reviewer"].isNotNull()
        & score["score_percent"].isNotNull(),
    )


def review_scores(films: DataFrame) -> DataFrame:
    """Return one row per cleaned film and review score.

    If a film has duplicate reviewers, callers should keep the row with the highest ``entry``.
    """
    exploded = films.select(
        "*", F.posexplode(reviewer_score_pairs()).alias("entry", "_score")
    )
    return exploded.select("*", "_score.*").drop("_score")
