"""The nine revenue marts and their rankings.

All marts share a long-format schema: ``factor``, ``label`` and ``total_revenue``, plus the
``revenue`` sum and ``fact_rows`` count it is derived from. Facts are aggregated to one row per
film before the join to labels, so individual fact rows are never joined or exploded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import rounded_mean
from reelmart.operators.keys import lookup_dates

# Number of labels in a top-N ranking.
MIN_RANKING_SIZE = 2
DEFAULT_RANKING_SIZE = 25
MAX_RANKING_SIZE = 50


@dataclass(frozen=True)
class Factor:
    """A film attribute by which revenue is reported.

    ``labels`` is a SQL expression for the array of a film's labels. The film's full revenue is
    attributed to each label, and a label listed twice is counted twice.
    """

    name: str
    view: str
    labels: str
    label_type: str = "string"

    @property
    def view_columns(self) -> tuple[str, ...]:
        return (
            f"{self.label_type}(label) AS {self.name}",
            "total_revenue",
            "build_number",
        )


def _release_part(date_part: str) -> str:
    return f"array_compact(array(string({date_part}(release_date_id))))"


FACTORS = {
    factor.name: factor
    for factor in (
        Factor("actor", "actors_revenues", "array_compact(actors)"),
        Factor("country", "country_revenues", "array_compact(countries)"),
        Factor("director", "director_revenues", "array_compact(directors)"),
        Factor("genre", "genre_revenues", "array_compact(genre)"),
        Factor("writer", "writer_revenues", "array_compact(writers)"),
        Factor("title", "movies_revenues", "array(title)"),
        Factor("release_month", "per_month_revenues", _release_part("monthname")),
        Factor("release_year", "per_year_revenues", _release_part("year"), "bigint"),
        Factor("rated", "per_rated_revenues", "array(rated)"),
    )
}
ALL_FACTORS = tuple(FACTORS)

# These report mean daily revenue, and only for films whose release date is in the date dimension.
RELEASE_FACTORS = ("release_month", "release_year")
# Low-cardinality factors are ranked in full; the others are limited to the top N.
FULLY_RANKED_FACTORS = (*RELEASE_FACTORS, "rated")
TOP_RANKED_FACTORS = tuple(name for name in FACTORS if name not in FULLY_RANKED_FACTORS)


def factor_named(name: str) -> Factor:
    if name not in FACTORS:
        raise ValueError(f"unknown factor {name!r}; choose from {', '.join(FACTORS)}")
    return FACTORS[name]


def film_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the ``revenue`` sum and ``fact_rows`` count per ``movie_id``."""
    return facts.groupBy("movie_id").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("fact_rows")
    )


def films_with_totals(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Join film attributes to ``film_totals``, dropping films that have no facts."""
    return movies.withColumnRenamed("id", "movie_id").join(
        film_totals(facts), "movie_id"
    )


def _factor_labels(factor: Factor) -> Column:
    label_struct = f"named_struct('factor', '{factor.name}', 'label', label)"
    return F.expr(
        f"transform(coalesce({factor.labels}, array()), label -> {label_struct})"
    )


def film_labels(
    movies: DataFrame, dates: DataFrame | None, factors: Sequence[str] = ALL_FACTORS
) -> DataFrame:
    """Return each ``movie_id`` with its ``labels``. Only the release factors require ``dates``."""
    labels = F.concat(
        *(_factor_labels(factor_named(name)) for name in dict.fromkeys(factors))
    )
    if any(name in RELEASE_FACTORS for name in factors):
        movies = lookup_dates(movies, dates, ["release_date_id"])
    return movies.select(F.col("id").alias("movie_id"), labels.alias("labels"))


def with_labels(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each film's totals to its ``film_labels`` with a sort-merge join.

    Spark would broadcast the labels based on their Parquet size, but they are far larger in memory.
    """
    return totals.join(labels.hint("merge"), "movie_id")


def label_contributions(labeled_totals: DataFrame, sign: int = 1) -> DataFrame:
    """Explode film totals into one contribution per label. A sign of -1 retracts them."""
    return labeled_totals.filter("fact_rows > 0").selectExpr(
        "inline(labels)",
        f"{sign} * revenue AS revenue",
        f"{sign} * fact_rows AS fact_rows",
    )


def aggregate_contributions(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions into mart rows, dropping labels with no remaining facts."""
    totals = contributions.groupBy("factor", "label").agg(
        F.sum("revenue").alias("revenue"), F.sum("fact_rows").alias("fact_rows")
    )
    revenue = F.col("revenue")
    is_averaged = F.col("factor").isin(*RELEASE_FACTORS)
    measure = F.when(is_averaged, rounded_mean(revenue, F.col("fact_rows"))).otherwise(
        revenue
    )
    return totals.filter("fact_rows > 0").withColumn("total_revenue", measure)


def build_marts(
    facts: DataFrame,
    movies: DataFrame,
    dates: DataFrame | None = None,
    factors: Sequence[str] = ALL_FACTORS,
) -> DataFrame:
    """Build the marts for the given factors in a single pass over the facts."""
    labeled_totals = with_labels(
        film_totals(facts), film_labels(movies, dates, factors)
    )
    return aggregate_contributions(label_contributions(labeled_totals))


def refresh_marts(
    marts: DataFrame, old_totals: DataFrame, new_totals: DataFrame
) -> DataFrame:
    """Incrementally update the marts from the old and new labeled totals of changed films."""
    existing = marts.select("factor", "label", "revenue", "fact_rows")
    return aggregate_contributions(
        existing.union(label_contributions(old_totals, -1)).union(
            label_contributions(new_totals)
        )
    )


def rank_labels(marts: DataFrame) -> DataFrame:
    """Rank each factor's labels by revenue, then by label. Intended for low-cardinality factors."""
    window = Window.partitionBy("factor").orderBy(
        F.desc("total_revenue"), F.asc_nulls_last("label")
    )
    rank = F.row_number().over(window).alias("rank")
    return marts.select("factor", rank, "label", "total_revenue")


def top_labels(marts: DataFrame, size: int = DEFAULT_RANKING_SIZE) -> DataFrame:
    """Return the top ``size`` labels per factor. Safe for high-cardinality factors."""
    if size not in range(MIN_RANKING_SIZE, MAX_RANKING_SIZE + 1):
        raise ValueError(
            f"size must be from {MIN_RANKING_SIZE} to {MAX_RANKING_SIZE}: {size}"
        )
    # Spark applies this filter in every task before the shuffle, so window partitions stay small.
    return rank_labels(marts).filter(F.col("rank") <= size)


def rank_factor(
    marts: DataFrame, factor: str, size: int = DEFAULT_RANKING_SIZE
) -> DataFrame:
    """Return the dashboard ranking for one factor, highest revenue first.

    Months, years and age ratings are ranked in full; other factors are limited to the top ``size``.
    """
    mart = marts.filter(F.col("factor") == factor_named(factor).name)
    ranking = (
        rank_labels(mart) if factor in FULLY_RANKED_FACTORS else top_labels(mart, size)
    )
    return ranking.orderBy("rank")
