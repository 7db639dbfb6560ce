"""Mart builds must keep films and their labels on the executors rather than broadcast them."""

import re

import pytest

from reelmart.plans.marts import ALL_FACTORS, build_marts
from reelmart.sources.inputs import read_inputs


def get_film_join_strategies(df, capsys) -> list[str]:
    df.explain()
    return re.findall(r"(\w+Join) \[movie_id", capsys.readouterr().out)


@pytest.mark.parametrize("factors", [ALL_FACTORS, ["genre"], ["release_year"]])
def test_build_marts_does_not_broadcast_films(spark, awkward_dir, capsys, factors):
    star_tables = read_inputs(
        spark, awkward_dir, "fact_revenues", "dim_movies", "dim_dates"
    )
    assert get_film_join_strategies(build_marts(*star_tables, factors), capsys) == [
        "SortMergeJoin"
    ]
