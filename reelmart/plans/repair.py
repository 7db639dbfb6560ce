"""Repair of star schema key constraints by removing duplicates and orphans and remapping ids.

A classified (``judged``) table has all its original rows, each with an ``outcome``, the
``survivor_id`` of its duplicate group, and the ``member_id`` that a surviving fact or score
references after the repair.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.keys import lookup_keys
from reelmart.operators.skew import salted_join

# Natural key column of each dimension that may contain duplicate members.
MEMBER_COLUMNS = {
    "dim_dates": "date_value",
    "dim_distributors": "distributor",
    "dim_movies_reviewers": "reviewer",
}
# Foreign key column of each table that references those dimensions by id.
REFERENCES = {"fact_revenues": "distributor_id", "dim_reviews_results": "reviewer_id"}

_OUTCOME_COLUMNS = ("outcome", "survivor_id", "member_id")


def _classify_members(dimension: DataFrame, natural_key: str) -> DataFrame:
    return lookup_keys(dimension, dimension, natural_key, "survivor_id").selectExpr(
        *dimension.columns,
        "if(id = survivor_id, 'kept', 'duplicate') AS outcome",
        "survivor_id",
        "bigint(NULL) AS member_id",
    )


def _classify_references(
    df: DataFrame,
    movies: DataFrame,
    members: DataFrame,
    fk_col: str,
    key: str,
    is_valid: Column,
) -> DataFrame:
    """Classify rows, marking the most recently updated per film and ``key`` as the survivor.

    Rows that have no matching film or fail ``is_valid`` are orphans and never survive.
    """
    films = movies.selectExpr("id AS movie_id", "true AS has_film")
    id_mapping = members.selectExpr(f"id AS {fk_col}", "survivor_id AS member_id")
    resolved = salted_join(df, films, ["movie_id"], "id", "left").join(
        id_mapping, fk_col, "left"
    )
    resolved = resolved.withColumn("is_orphan", F.isnull("has_film") | ~is_valid)
    # Give each orphan its own window partition to avoid skew when many share a dangling id.
    window = Window.partitionBy(
        "movie_id", key, F.when(F.col("is_orphan"), F.col("id"))
    )
    survivor_id = F.first("id").over(
        window.orderBy(F.desc("updated_date"), F.desc("id"))
    )
    return resolved.withColumn(
        "survivor_id", F.when(~F.col("is_orphan"), survivor_id)
    ).selectExpr(
        *df.columns,
        f"""CASE WHEN is_orphan THEN 'orphan' WHEN id <> survivor_id THEN 'duplicate'
                 WHEN member_id <=> {fk_col} THEN 'kept' ELSE 'repointed' END AS outcome""",
        "survivor_id",
        "if(id = survivor_id, member_id, NULL) AS member_id",
    )


def judge(star: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Classify the rows of a star schema table other than the film dimension."""
    df, movies = star[table], star["dim_movies"]
    if table in MEMBER_COLUMNS:
        return _classify_members(df, MEMBER_COLUMNS[table])
    if table == "fact_revenues":
        members = judge(star, "dim_distributors")
        key = "date_id"
        is_valid = F.lit(True)
    else:
        members = judge(star, "dim_movies_reviewers")
        key = "member_id"
        is_valid = F.isnotnull("member_id")
    return _classify_references(df, movies, members, REFERENCES[table], key, is_valid)


def survivors(judged: DataFrame, table: str) -> DataFrame:
    """Return the repaired table: the surviving rows with their foreign keys remapped."""
    df = judged.filter("id = survivor_id")
    remapped_keys = (
        {REFERENCES[table]: F.col("member_id")} if table in REFERENCES else {}
    )
    return df.withColumns(remapped_keys).drop(*_OUTCOME_COLUMNS)


def set_aside(judged: DataFrame) -> DataFrame:
    """Return the orphan and duplicate rows with their original columns and a ``reason``."""
    rejected = judged.filter("NOT id <=> survivor_id").drop("member_id")
    return rejected.withColumnRenamed("outcome", "reason")
