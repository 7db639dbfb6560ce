"""Daily revenue time series for each film's theatrical run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def aggregate_daily_revenue(facts: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``theaters`` to one row per film and date."""
    return facts.groupBy("movie_id", "date_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("theaters_number").alias("theaters")
    )


def with_run_day_and_week(daily_revenue: DataFrame) -> DataFrame:
    """Add the zero-based ``day`` and ``week`` of each film's run, counted from its first date."""
    first_date = F.min("date_id").over(Window.partitionBy("movie_id"))
    with_day = daily_revenue.withColumn("day", F.datediff("date_id", first_date))
    return with_day.withColumn("week", F.expr("day div 7"))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join on ``movie_id`` to add ``title`` as the first column, dropping unmatched rows."""
    titles = movies.selectExpr("id AS movie_id", "title")
    return df.join(titles, "movie_id").select("title", *df.columns)
