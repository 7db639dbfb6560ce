"""Build the merge source for each star schema table from a batch of changes.

``films`` are cleaned active detail changes, and ``revenues`` are active revenue changes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import lookup_dates, lookup_keys
from reelmart.operators.merge import get_effective_changes
from reelmart.plans.films import DATE_ROLES, REVIEWER_RULE
from reelmart.plans.revenues import FACT_ORDER, NO_DISTRIBUTOR
from reelmart.plans.reviews import (
    DEFAULT_REVIEWER,
    SCORE_KEY,
    explode_ratings,
    review_scores,
)


def extract_dates(films: DataFrame | None, revenues: DataFrame | None) -> DataFrame:
    """Return all release, DVD, production-year and revenue dates as ``date_value``."""
    dates = []
    if films is not None:
        dates.append(films.select(F.explode(F.array(*DATE_ROLES))))
    if revenues is not None:
        dates.append(revenues.select("revenue_date"))
    return reduce(DataFrame.union, dates).toDF("date_value")


def resolve_dates(films: DataFrame, dates: DataFrame) -> DataFrame:
    """Null out film dates missing from the date dimension and count them in ``unresolved``."""
    non_null_count = F.size(F.array_compact(F.array(*DATE_ROLES)))
    resolved = lookup_dates(
        films.withColumn("unresolved", non_null_count), dates, DATE_ROLES
    )
    return resolved.withColumn("unresolved", F.col("unresolved") - non_null_count)


def extract_distributors(revenues: DataFrame) -> DataFrame:
    """Return all ``distributor`` values except the ``NO_DISTRIBUTOR`` placeholder."""
    return revenues.select("distributor").filter(F.col("distributor") != NO_DISTRIBUTOR)


def filter_valid_reviewers(ratings: DataFrame) -> DataFrame:
    """Keep rows whose ``reviewer`` passes the reviewer dimension's validation rule."""
    return ratings.filter(REVIEWER_RULE.problem(F.col("reviewer")).isNull())


def extract_reviewers(films: DataFrame) -> DataFrame:
    """Return all valid ``reviewer`` names in the films' ratings, plus the default reviewer."""
    reviewers = explode_ratings(films).select("reviewer")
    default_reviewer = films.sparkSession.range(1, numPartitions=1).select(
        F.lit(DEFAULT_REVIEWER)
    )
    return filter_valid_reviewers(reviewers).union(default_reviewer)


def film_updates(films: DataFrame) -> DataFrame:
    """Return the effective document change for each title."""
    return get_effective_changes(films, ["title"], "refreshed_at")


def score_changes(films: DataFrame) -> DataFrame:
    """Return all review scores with the columns needed to deduplicate by title and reviewer."""
    return review_scores(films).select(
        *SCORE_KEY, "score_percent", "entry", "refreshed_at", "is_update"
    )


def score_updates(scores: DataFrame) -> DataFrame:
    """Return the effective score change for each title and reviewer."""
    return get_effective_changes(scores, SCORE_KEY, "refreshed_at", then_by=["entry"])


def fact_updates(revenues: DataFrame, distributors: DataFrame) -> DataFrame:
    """Map revenues with a resolved ``movie_id`` to the fact table's columns."""
    valid_distributors = distributors.filter(F.col("distributor") != NO_DISTRIBUTOR)
    return lookup_keys(
        revenues, valid_distributors, "distributor", "distributor_id"
    ).selectExpr(
        "movie_id",
        "revenue_date AS date_id",
        "distributor_id",
        "revenue",
        "theaters AS theaters_number",
        f"struct({', '.join(FACT_ORDER)}) AS decided_by",
    )


def revenue_deltas(upserted_facts: DataFrame) -> DataFrame:
    """Compute per-film revenue and row count deltas from upserted facts with ``former_revenue``."""
    return upserted_facts.groupBy("movie_id").agg(
        F.sum(F.col("revenue") - F.zeroifnull("former_revenue")).alias("revenue"),
        F.count_if(F.isnull("former_revenue")).alias("fact_rows"),
    )


def with_distributor(facts: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add the ``distributor`` name to each fact; null if its id is missing or unmatched."""
    names = distributors.selectExpr("id AS distributor_id", "distributor")
    return facts.join(names, "distributor_id", "left")


def with_reviewer(scores: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Add the ``reviewer`` name to each score; null if its id is unmatched."""
    return scores.join(
        reviewers.selectExpr("id AS reviewer_id", "reviewer"), "reviewer_id", "left"
    )
