"""Box-office reports built on the star schema.

Facts are aggregated per film, or per film and day or week, before joins and window functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.centrality import (
    explode_memberships,
    page_rank,
    count_distinct_partners,
)
from reelmart.operators.ranking import number_rows
from reelmart.operators.skew import salted_join
from reelmart.plans.films import distinct_elements
from reelmart.plans.marts import films_with_totals
from reelmart.plans.runs import (
    aggregate_daily_revenue,
    with_run_day_and_week,
    with_titles,
)
from reelmart.plans.star import with_distributor
from reelmart.reports.reviews import compute_mean_scores

OPENING_DAYS = 7
CHART_WEEK_STARTS_ON = "Friday"
TOP_TITLES = 5
CENTRALITY_ITERATIONS = 20


def _release_year() -> Column:
    return F.year("release_date_id").cast("long").alias("release_year")


def wide_facts(
    facts: DataFrame, movies: DataFrame, distributors: DataFrame, scores: DataFrame
) -> DataFrame:
    """Denormalize facts with dimension attributes, dropping those with no matching film."""
    films = movies.selectExpr(
        "id AS movie_id",
        "title",
        "rated",
        "get(genre, 0) AS main_genre",
        "release_date_id",
    ).join(compute_mean_scores(scores), "movie_id", "left")
    enriched = with_distributor(
        salted_join(facts, films, ["movie_id"], spread_by="id"), distributors
    )
    return enriched.select(
        F.col("id").alias("fact_id"),
        "date_id",
        "revenue",
        "theaters_number",
        "title",
        "rated",
        "main_genre",
        F.datediff("date_id", "release_date_id").alias("days_since_release"),
        "distributor",
        "mean_score",
    )


def market_shares(facts: DataFrame, distributors: DataFrame) -> DataFrame:
    """Each distributor's films, revenue, share and rank per month; null stands for none."""
    monthly = (
        with_distributor(facts, distributors)
        .groupBy(F.trunc("date_id", "month").alias("month_start"), "distributor")
        .agg(
            F.count_distinct("movie_id").alias("films"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    month_window = Window.partitionBy("month_start")
    return monthly.withColumns(
        {
            "share": F.try_divide(
                "total_revenue", F.sum("total_revenue").over(month_window)
            ),
            "rank": F.rank().over(month_window.orderBy(F.desc("total_revenue"))),
        }
    )


def weekly_chart(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank films by weekly revenue, with the previous week's figures and a running total."""
    week_start = F.next_day(F.date_sub("date_id", 7), CHART_WEEK_STARTS_ON).alias(
        "week_start"
    )
    weekly = facts.groupBy("movie_id", week_start).agg(
        F.sum("revenue").alias("revenue")
    )
    ranked = number_rows(
        with_titles(weekly, movies),
        ["week_start"],
        [F.desc("revenue"), "title", "movie_id"],
    ).withColumn("rank", F.col("position").cast("int"))

    film_window = Window.partitionBy("movie_id").orderBy("week_start")
    played_last_week = F.lag("week_start").over(film_window) == F.date_sub(
        "week_start", 7
    )
    return ranked.select(
        "week_start",
        "title",
        "revenue",
        "rank",
        F.when(played_last_week, F.lag("rank").over(film_window)).alias(
            "previous_rank"
        ),
        F.when(played_last_week, F.lag("revenue").over(film_window)).alias(
            "previous_revenue"
        ),
        F.sum("revenue").over(film_window).alias("cumulative_revenue"),
    )


def run_summaries(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize each film's run: opening week, peak day, max theaters and opening multiple."""
    revenue, day = F.col("revenue"), F.col("day")
    runs = (
        with_run_day_and_week(aggregate_daily_revenue(facts))
        .groupBy("movie_id")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            F.count("*").alias("days_reported"),
            F.sum(revenue).alias("total_revenue"),
            F.sum(F.when(day < OPENING_DAYS, revenue)).alias("opening_revenue"),
            F.max_by("date_id", F.struct(revenue, -day)).alias("peak_date"),
            F.max("theaters").alias("max_theaters"),
        )
    )
    opening = F.col("opening_revenue")
    runs = runs.withColumn(
        "multiple", F.when(opening > 0, F.col("total_revenue") / opening)
    )
    return with_titles(runs, movies).drop("movie_id")


def top_titles(
    facts: DataFrame, movies: DataFrame, top_n: int = TOP_TITLES
) -> DataFrame:
    """Return the ``top_n`` highest-grossing films per genre and release year."""
    film_genres = films_with_totals(
        facts, movies.filter("release_date_id IS NOT NULL")
    ).select(
        F.explode(distinct_elements("genre")).alias("genre"),
        _release_year(),
        "title",
        F.col("revenue").alias("total_revenue"),
    )
    window = Window.partitionBy("genre", "release_year").orderBy(
        F.desc("total_revenue"), "title"
    )
    rank = F.row_number().over(window).alias("rank")
    ranked = film_genres.select("genre", "release_year", rank, "title", "total_revenue")
    return ranked.filter(F.col("rank") <= top_n)


def revenue_cube(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate film count and revenue for every combination of genre, age rating and release year.

    A film can have several genres, so rolling up per-genre rows would double count it. Each film
    is exploded into one row per genre, plus one row for the subtotals across all genres.
    """
    genres = distinct_elements("genre")
    null_genre = F.array(F.lit(None).cast("string"))
    genre_entries = F.concat(
        null_genre, F.when(F.size(genres) > 0, genres).otherwise(null_genre)
    )
    films = films_with_totals(facts, movies).select(
        F.posexplode(genre_entries).alias("entry", "genre"),
        "rated",
        _release_year(),
        "revenue",
    )
    base_columns = ["by_genre", "genre"]
    subsets = [[], ["rated"], ["release_year"], ["rated", "release_year"]]
    cube = (
        films.withColumn("by_genre", F.col("entry") > 0)
        .groupingSets(
            [base_columns + subset for subset in subsets], *base_columns, *subsets[-1]
        )
        .agg(
            (F.grouping("rated") == 0).alias("by_rated"),
            (F.grouping("release_year") == 0).alias("by_year"),
            F.count("*").alias("films"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    flags = ("by_genre", "by_rated", "by_year")
    return cube.select(
        *flags, "genre", "rated", "release_year", "films", "total_revenue"
    )


def aggregate_director_actor_revenue(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the film count, total revenue and top-grossing title per director-actor pair."""
    director_films = films_with_totals(facts, movies).select(
        F.explode(distinct_elements("directors")).alias("director"),
        "actors",
        "title",
        "revenue",
    )
    credits = director_films.withColumn("actor", F.explode(distinct_elements("actors")))
    return credits.groupBy("director", "actor").agg(
        F.count("*").alias("films"),
        F.sum("revenue").alias("total_revenue"),
        F.min(F.struct(-F.col("revenue"), "title"))["title"].alias("best_title"),
    )


def compute_actor_centrality(
    movies: DataFrame, iterations: int = CENTRALITY_ITERATIONS
) -> DataFrame:
    """Compute each actor's distinct co-star count and PageRank in the co-star graph."""
    memberships = explode_memberships(movies, "id", "actors")
    centrality = count_distinct_partners(memberships).join(
        page_rank(memberships, iterations), "member"
    )
    return centrality.withColumnRenamed("member", "actor")
