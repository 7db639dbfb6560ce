"""Approximate aggregations using mergeable sketches, which shuffle summaries instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.skew import find_frequent_values, salted_join
from reelmart.plans.films import distinct_elements

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
HEAVY_HITTER_MIN_SHARE = 0.01


def estimate_revenue_quantiles(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the fact count and approximate daily revenue quantiles per genre."""
    genres = movies.select(
        F.col("id").alias("movie_id"), distinct_elements("genre").alias("genres")
    )
    estimates = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_join(facts, genres, ["movie_id"], spread_by="id")
        .select(F.explode("genres").alias("genre"), "revenue")
        .groupBy("genre")
        .agg(
            F.count("*").alias("fact_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_titles(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct titles per distributor and load month, with subtotals."""
    month_start = F.trunc(F.col("stg_created_date").cast("date"), "month").alias(
        "month_start"
    )
    # Hash titles first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("title"), DISTINCT_SKETCH_BITS)
    monthly_sketches = raw.groupBy("distributor", month_start).agg(
        F.count("*").alias("rows"), sketch.alias("titles")
    )
    return monthly_sketches.cube("distributor", "month_start").agg(
        F.sum("rows").alias("landed_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("approx_titles"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a string column, with row counts.

    A sketch produces a bounded list of candidates, and a second scan counts only those.
    """
    candidates = find_frequent_values(df, columns, min_share / 2)
    candidate_columns = [
        F.when(F.col(column).isin(values), F.col(column)).alias(column)
        for column, values in zip(columns, candidates)
    ]
    value_counts = (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
    )
    total_rows = F.sum("approx_rows").over(Window.partitionBy("column_name"))
    return (
        value_counts.withColumn(
            "is_heavy", F.col("approx_rows") / total_rows >= min_share
        )
        .filter("is_heavy AND key_value IS NOT NULL")
        .drop("is_heavy")
    )
