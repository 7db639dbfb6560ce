"""Integrity checks for the star schema, which doesn't enforce its declared keys or delete rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import NOT_AVAILABLE
from reelmart.operators.changes import DELETE, INSERT, filter_upserts
from reelmart.operators.latest import latest_per_key
from reelmart.operators.skew import find_duplicate_key_rows, salted_join
from reelmart.plans.films import DATE_ROLES, clean_films
from reelmart.plans.marts import film_totals
from reelmart.plans.revenues import FACT_KEY
from reelmart.plans.reviews import reviewer_score_pairs

UNIQUE_KEYS = {
    "dim_dates": ("date_value",),
    "dim_distributors": ("distributor",),
    "dim_movies_reviewers": ("reviewer",),
    "dim_reviews_results": ("movie_id", "reviewer_id"),
    "fact_revenues": ("movie_id", "date_id"),
}

# Each entry is (child table, foreign key columns, parent table, parent key).
FOREIGN_KEYS = (
    ("dim_movies", DATE_ROLES, "dim_dates", "date_value"),
    ("dim_reviews_results", ("movie_id",), "dim_movies", "id"),
    ("dim_reviews_results", ("reviewer_id",), "dim_movies_reviewers", "id"),
    ("fact_revenues", ("movie_id",), "dim_movies", "id"),
    ("fact_revenues", ("distributor_id",), "dim_distributors", "id"),
    ("fact_revenues", ("date_id",), "dim_dates", "date_value"),
)
# These dimensions grow with the fact table, so their joins need a shuffle and must handle skew.
LARGE_DIMENSIONS = ("dim_movies",)

# Summed revenue is "close" if it is off by at most the reported gross divided by this value.
GROSS_TOLERANCE_DIVISOR = 20


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored row and unique or foreign key constraint it violates."""

    def format_violations(
        df: DataFrame, table: str, rule: str, key_columns: Column
    ) -> DataFrame:
        report = df.select(F.lit(table), "id", F.lit(rule), key_columns)
        return report.toDF("table_name", "row_id", "rule", "key_columns")

    violations = [
        format_violations(
            find_duplicate_key_rows(tables[table], key, "id"),
            table,
            "unique",
            F.lit(",".join(key)),
        )
        for table, key in UNIQUE_KEYS.items()
    ]
    for table, columns, parent, parent_key in FOREIGN_KEYS:
        child_keys = (
            tables[table].unpivot("id", list(columns), "column", "value").dropna()
        )
        parent_keys = tables[parent].select(F.col(parent_key).alias("value"))
        if parent in LARGE_DIMENSIONS:
            orphans = salted_join(
                child_keys, parent_keys, ["value"], spread_by="id", how="left_anti"
            )
        else:
            orphans = child_keys.join(parent_keys, "value", "left_anti")
        violations.append(format_violations(orphans, table, "foreign", F.col("column")))
    return reduce(DataFrame.union, violations)


def find_stale_facts(
    revenue_changes: DataFrame, facts: DataFrame, movies: DataFrame
) -> DataFrame:
    """Find facts whose source records are now all deleted or reassigned to another title."""

    def last_change_time(action: str) -> Column:
        return F.max(F.when(F.col("change_action") == action, F.col("refreshed_at")))

    source_records = (
        revenue_changes.filter(F.col("change_action").isin(INSERT, DELETE))
        .groupBy(*FACT_KEY, "id")
        .agg(
            last_change_time(INSERT).alias("inserted_at"),
            last_change_time(DELETE).alias("deleted_at"),
        )
    )
    is_deleted = F.isnull("inserted_at") | (F.col("deleted_at") > F.col("inserted_at"))
    deleted_keys = (
        source_records.groupBy("title", F.col("revenue_date").alias("date_id"))
        .agg(
            F.every(is_deleted.eqNullSafe(True)).alias("is_withdrawn"),
            F.max("deleted_at").alias("withdrawn_at"),
        )
        .filter("is_withdrawn")
        .join(movies.selectExpr("title", "id AS movie_id"), "title")
    )
    return facts.join(deleted_keys, ["movie_id", "date_id"]).selectExpr(
        "id AS fact_id", "title", "date_id", "revenue", "withdrawn_at"
    )


def find_stale_scores(
    detail_changes: DataFrame,
    scores: DataFrame,
    movies: DataFrame,
    reviewers: DataFrame,
) -> DataFrame:
    """Find stored scores whose reviewer no longer rates the film in its latest document."""
    latest_documents = latest_per_key(
        filter_upserts(detail_changes), ["title"], ["refreshed_at"]
    )
    films = (
        clean_films(latest_documents)
        .filter("is_document")
        .select(
            "title",
            "refreshed_at",
            reviewer_score_pairs()["reviewer"].alias("still_rated_by"),
        )
        .join(movies.selectExpr("title", "id AS movie_id"), "title")
    )
    return (
        scores.join(films, "movie_id")
        .join(reviewers.selectExpr("id AS reviewer_id", "reviewer"), "reviewer_id")
        .filter(~F.array_contains("still_rated_by", F.col("reviewer")))
        .selectExpr(
            "id AS score_id", "title", "reviewer", "score_percent", "refreshed_at"
        )
    )


def summarize_pending_revenues(pending: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Summarize pending revenue per title and whether its document is missing or quarantined."""
    pending_totals = pending.groupBy("title").agg(
        F.count("*").alias("parked_rows"), F.sum("revenue").alias("parked_revenue")
    )
    quarantined_titles = quarantine.select(
        "title", F.lit("quarantined").alias("reason")
    ).distinct()
    return pending_totals.join(quarantined_titles, "title", "left").fillna(
        {"reason": "no_document"}
    )


def reconcile_gross_revenue(movies: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare summed fact revenue with the reported gross per IMDb id, including re-releases."""
    totals = (
        movies.filter(F.col("imdb_id") != NOT_AVAILABLE)
        .join(film_totals(facts), F.col("id") == F.col("movie_id"), "left")
        .groupBy("imdb_id")
        .agg(
            F.count("*").alias("titles"),
            F.max("boxoffice").alias("claimed"),
            F.sum("revenue").alias("summed"),
        )
        .withColumn("difference", F.col("summed") - F.col("claimed"))
    )
    abs_difference = F.abs(F.col("difference").cast("decimal(20,0)"))
    status = (
        F.when(F.isnull("summed"), "no_facts")
        .when(F.isnull("claimed"), "no_claim")
        .when(abs_difference * GROSS_TOLERANCE_DIVISOR <= F.col("claimed"), "close")
        .when(F.col("difference") < 0, "under")
        .otherwise("over")
    )
    return totals.withColumn("status", status)
