"""Test the warehouse end to end on two input batches against manually computed results.

All films and figures, including the malformed records, are synthetic test data.
"""

from dataclasses import replace
from datetime import date, datetime

import pytest
from reelmart.plans.marts import FACTORS, build_marts, rank_factor
from reelmart.plans.runs import with_titles
from reelmart.plans.star import with_distributor, with_reviewer
from reelmart.warehouse import Warehouse
from tests.support import collect_rows

DAY_1 = datetime(2024, 1, 1)
DAY_2 = datetime(2024, 1, 2)

ALPHA = {
    "APICallTitle": "Alpha",
    "Title": "Alpha: The Film",
    "Year": "2020",
    "Rated": "PG",
    "Released": "06 Mar 2020",
    "DVD": "01 Sep 2020",
    "Genre": "Action, Drama",
    "Director": "Dee",
    "Writer": "Wen, Wyn",
    "Actors": "Ari, Bo",
    "Country": "France, Japan",
    "Awards": "1 win",
    "imdbRating": "8.7",
    "Ratings": [
        {"Source": "Site A", "Value": "8.7/10"},
        {"Source": "Site B", "Value": "91%"},
    ],
}
ALPHA_REVISED = {
    **ALPHA,
    "DVD": "N/A",
    "Genre": "Action",
    "Awards": "2 wins",
    "Ratings": [{"Source": "Site B", "Value": "93%"}],
}
BETA = {
    "APICallTitle": "Beta, The",
    "Title": "The Beta",
    "Year": "2018-2020",
    "Rated": "N/A",
    "Released": "N/A",
    "Genre": "Drama",
    "Director": "N/A",
    "Writer": "Wen",
    "Actors": "Bo",
    "Country": "Japan",
}
GAMMA = {
    "APICallTitle": "Gamma",
    "Title": "Gamma",
    "Year": "2019",
    "Rated": "R",
    "Released": "15 Mar 2019",
    "Genre": "Comedy",
    "Director": "Dee",
    "Actors": "Cy",
    "Country": "France",
    "imdbRating": "6.0",
    "Ratings": [{"Source": "Site C", "Value": "57/100"}],
}

FIRST_MARTS = {
    "title": {"Alpha": 301, "Beta, The": 50},
    "genre": {"Action": 301, "Drama": 351},
    "actor": {"Ari": 301, "Bo": 351},
    "director": {"Dee": 301},
    "writer": {"Wen": 351, "Wyn": 301},
    "country": {"France": 301, "Japan": 351},
    "rated": {"N/A": 50, "PG": 301},
    "release_month": {"Mar": 151},
    "release_year": {"2020": 151},
}
FINAL_MARTS = {
    "title": {"Alpha": 441, "Beta, The": 50, "Gamma": 70},
    "genre": {"Action": 441, "Comedy": 70, "Drama": 50},
    "actor": {"Ari": 441, "Bo": 491, "Cy": 70},
    "director": {"Dee": 511},
    "writer": {"Wen": 491, "Wyn": 441},
    "country": {"France": 511, "Japan": 491},
    "rated": {"N/A": 50, "PG": 441, "R": 70},
    "release_month": {"Mar": 128},
    "release_year": {"2019": 70, "2020": 147},
}


def collect_totals_by_factor(marts_df) -> dict[str, dict[str, int]]:
    totals_by_factor = {}
    for factor, label, total in collect_rows(
        marts_df, "factor", "label", "total_revenue"
    ):
        assert label not in totals_by_factor.setdefault(factor, {})
        totals_by_factor[factor][label] = total
    return totals_by_factor


def assert_final_state(warehouse: Warehouse) -> None:
    movies_df = warehouse.movies.read()
    facts_df = with_distributor(warehouse.facts.read(), warehouse.distributors.read())
    scores_df = with_reviewer(warehouse.scores.read(), warehouse.reviewers.read())
    assert collect_rows(
        warehouse.rejected_revenues.read(), "row_number", "column_name"
    ) == [
        (5, "theaters"),
        (6, "revenue_date"),
    ]
    assert collect_rows(
        warehouse.revenue_changes.read(), "is_update", "change_action", "revenue"
    ) == [
        *((False, "INSERT", revenue) for revenue in (40, 50, 70, 100, 201)),
        (True, "DELETE", 201),
        (True, "INSERT", 301),
    ]
    assert collect_rows(
        with_titles(facts_df, movies_df), "title", "date_id", "distributor", "revenue"
    ) == [
        ("Alpha", date(2020, 3, 6), "North", 100),
        ("Alpha", date(2020, 3, 7), "East", 301),
        ("Alpha", date(2020, 3, 8), "East", 40),
        ("Beta, The", date(2020, 3, 6), None, 50),
        ("Gamma", date(2020, 3, 6), "South", 70),
    ]
    assert collect_rows(
        with_titles(scores_df, movies_df), "title", "reviewer", "score_percent"
    ) == [
        ("Alpha", "IMDb", 87),
        ("Alpha", "Site A", 86),
        ("Alpha", "Site B", 93),
        ("Gamma", "IMDb", 60),
        ("Gamma", "Site C", 56),
    ]
    assert warehouse.raw_revenues.read().count() == 6
    assert warehouse.dates.read().count() == 8
    assert warehouse.distributors.read().count() == 3
    assert warehouse.parked_revenues.read().isEmpty()
    assert collect_rows(warehouse.quarantine.read(), "title", "problem") == [
        ("Nameless", "missing")
    ]
    assert collect_totals_by_factor(warehouse.marts.read()) == FINAL_MARTS


def test_rank_factor_rejects_unknown_factor_and_out_of_range_size(warehouse):
    marts_df = build_marts(
        warehouse.facts.read(), warehouse.movies.read(), warehouse.dates.read()
    )
    for factor, size in [("budget", 25), ("genre", 1), ("genre", 51)]:
        with pytest.raises(ValueError):
            rank_factor(marts_df, factor, size)
    assert all(rank_factor(marts_df, factor, 50).isEmpty() for factor in FACTORS)
