"""Parsing and validation of typed film attributes from JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import parse_value
from reelmart.functions.text import (
    NOT_AVAILABLE,
    parse_amount,
    null_if_placeholder,
    split_list,
    written_date,
    parse_year_range,
)
from reelmart.operators.changes import filter_upserts
from reelmart.operators.validation import Rule

# Schema of the document fields that the warehouse reads. Field names are case-sensitive.
DOCUMENT_TYPE = """struct<
    Title: string, Year: string, Rated: string, Released: string, Runtime: string, Genre: string,
    Director: string, Writer: string, Actors: string, Plot: string, Language: string,
    Country: string, Awards: string, Poster: string, imdbRating: string, imdbVotes: string,
    imdbID: string, Type: string, DVD: string, BoxOffice: string, Production: string,
    Ratings: array<struct<Source: string, Value: string>>
>"""

FILM_ATTRIBUTES = (
    "full_title",
    "start_year_date_id",
    "end_year_date_id",
    "rated",
    "release_date_id",
    "length_min",
    "genre",
    "directors",
    "writers",
    "actors",
    "plot",
    "languages",
    "countries",
    "awards",
    "poster_url",
    "imdb_id",
    "is_series",
    "dvd_release_date_id",
    "boxoffice",
    "production",
)
DATE_ROLES = (
    "release_date_id",
    "dvd_release_date_id",
    "start_year_date_id",
    "end_year_date_id",
)
LIST_ATTRIBUTES = ("genre", "directors", "writers", "actors", "languages", "countries")

# Column constraints of the film and reviewer dimensions.
FILM_RULES = (
    Rule("title", max_length=200),
    Rule("full_title", max_length=200),
    Rule("rated", max_length=10, required=False),
    Rule("imdb_id", max_length=50, required=False),
    Rule("production", max_length=200, required=False),
)
REVIEWER_RULE = Rule("reviewer", max_length=255)


def _parse_attributes(document: Column) -> dict[str, Column]:
    start_year, end_year = parse_year_range(document["Year"])
    # A document with no type is treated as a series.
    is_series = F.coalesce(document["Type"] == "series", F.lit(True))
    return {
        "is_document": document.isNotNull(),
        "full_title": document["Title"],
        "start_year_date_id": start_year,
        "end_year_date_id": end_year,
        "rated": document["Rated"],
        "release_date_id": written_date(document["Released"]),
        "length_min": parse_amount(document["Runtime"], suffix=" min"),
        "genre": split_list(document["Genre"]),
        "directors": split_list(document["Director"]),
        "writers": split_list(document["Writer"]),
        "actors": split_list(document["Actors"]),
        "plot": document["Plot"],
        "languages": split_list(document["Language"]),
        "countries": split_list(document["Country"]),
        "awards": document["Awards"],
        "poster_url": document["Poster"],
        "imdb_id": document["imdbID"],
        "is_series": is_series,
        "dvd_release_date_id": written_date(document["DVD"]),
        "boxoffice": parse_amount(document["BoxOffice"], prefix="$"),
        "production": null_if_placeholder(document["Production"], NOT_AVAILABLE),
        "imdb_votes": F.when(~is_series, parse_amount(document["imdbVotes"])),
        "imdb_rating": document["imdbRating"],
        "ratings": document["Ratings"],
    }


def clean_films(documents: DataFrame) -> DataFrame:
    """Add the typed attributes and raw ratings from each JSON ``response``.

    Malformed values become null instead of failing the load, and an unparsable response is
    treated as having all fields missing.
    """
    fields = F.try_variant_get(parse_value("response"), "$", DOCUMENT_TYPE)
    # The explode blocks predicate pushdown, so downstream filters never reparse the document.
    parsed = documents.withColumn("_document", F.explode(F.array(fields)))
    return parsed.withColumns(_parse_attributes(F.col("_document"))).drop("_document")


def changed_films(detail_changes: DataFrame) -> DataFrame:
    """Return cleaned films for the upserts in ``detail_changes``."""
    # Rebalance because documents compress so well that the scan has too few tasks for parsing.
    return clean_films(filter_upserts(detail_changes).hint("rebalance", "title"))


def _film_validation_errors() -> list[Column]:
    return [rule.problem(F.col(rule.column)) for rule in FILM_RULES]


def filter_valid_films(films: DataFrame) -> DataFrame:
    """Return the cleaned films that satisfy the film dimension's constraints."""
    return films.filter(F.coalesce(*_film_validation_errors()).isNull())


def find_film_violations(films: DataFrame) -> DataFrame:
    """Return one row per cleaned film and violation, with its ``column_name`` and ``problem``."""

    def build_violation(rule: Rule, error: Column) -> Column:
        return F.struct(F.lit(rule.column).alias("column_name"), error.alias("problem"))

    film_violations = F.array(
        *map(build_violation, FILM_RULES, _film_validation_errors())
    )
    reviewer_violations = F.transform(
        F.coalesce("ratings", F.array()),
        lambda rating: build_violation(
            REVIEWER_RULE, REVIEWER_RULE.problem(rating["Source"])
        ),
    )
    violations = F.inline(F.array_union(film_violations, reviewer_violations))
    return films.select("*", violations).filter("problem IS NOT NULL")


def with_joined_lists(films: DataFrame, separator: str = "|") -> DataFrame:
    """Convert list attributes to delimited strings for consumers without array support."""
    return films.withColumns(
        {name: F.array_join(name, separator) for name in LIST_ATTRIBUTES}
    )


def distinct_elements(array_column: str) -> Column:
    """Remove nulls and duplicates from an array column."""
    return F.array_distinct(F.array_compact(array_column))
