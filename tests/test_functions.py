from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.functions import json_values, numbers, scores, text, times
from tests.support import session_settings


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input string to its result."""

    def apply_column_fn(column_fn, values) -> dict:
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return dict(map(tuple, df.select("value", column_fn(F.col("value"))).collect()))

    return apply_column_fn


def test_percent_scores(evaluate):
    expected = {
        "91%": 91,
        "150%": 150,
        " 64 ": 64,
        "-3": -3,
        "7.5/10": 75,
        "2/3": 66,
        "-1/3": -33,
    }
    expected |= {"8.7/10": 86, "57/100": 56, " 7 / 10 ": 70, None: None}
    expected |= dict.fromkeys(
        ["7.5", "87.5%", "5/0", "abc", "N/A", "", "1/2/3", "9" * 20], -1
    )
    assert evaluate(scores.percent_score, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.decimals(-1000, 1000, places=12)] * 2), min_size=1, max_size=30
    )
)
def test_exact_percent_matches_truncated_fraction(evaluate, pairs):
    expected = {"8.7/10": 87, "57/100": 57, "29/100": 29, ".5/1.": 50}
    expected |= {
        f"{a:f}/{b:f}": int(100 * Fraction(a) / Fraction(b)) if b else -1
        for a, b in pairs
    }
    assert (
        evaluate(lambda value: scores.percent_score(value, exact=True), expected)
        == expected
    )


def test_ten_point_scores_round_half_up(evaluate):
    expected = {"8.7": 87, "1.15": 12, "10": 100, "N/A": None, "NaN": None, "": None}
    assert evaluate(scores.ten_point_score, expected) == expected


def test_parses_dates_with_abbreviated_month_names(evaluate):
    expected = dict.fromkeys(
        ["06 Mar 2020", "6 Mar 2020", "06 MAR 2020"], date(2020, 3, 6)
    )
    expected |= dict.fromkeys(
        ["31 Feb 2020", "N/A", "2020-03-06", "6 March 2020", "6 Mar 2020\n"]
    )
    assert evaluate(text.written_date, expected) == expected


def test_iso_date_and_integer_parsing_is_strict(evaluate):
    dates = {"2020-02-29": date(2020, 2, 29)}
    dates |= dict.fromkeys(
        ["2021-02-29", "2020-2-9", "2020", " 2020-02-29", "2020-02-29T00"]
    )
    assert evaluate(text.iso_date, dates) == dates
    integers = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    integers |= dict.fromkeys([str(2**63), " 7", "7.0", "1e3", "1,000", "-"])
    assert evaluate(text.integer, integers) == integers


def test_parse_amount_requires_valid_format(evaluate):
    dollars = {"$1,234,567": 1234567, "$12": 12, "1234": 1234, " -$1,000 ": -1000}
    dollars |= dict.fromkeys(
        ["1$2,,3", "$1,23", "$,123", "$$1", "1$", "£1", "$", "$" + "9" * 20]
    )
    assert (
        evaluate(lambda value: text.parse_amount(value, prefix="$"), dollars) == dollars
    )
    minutes = {
        "101 min": 101,
        "7": 7,
        **dict.fromkeys(["1 min0", "1 h 30 min", " min"]),
    }
    assert (
        evaluate(lambda value: text.parse_amount(value, suffix=" min"), minutes)
        == minutes
    )


def test_parses_year_ranges(evaluate):
    expected = {
        "2020": [2020, None],
        "2018-2020": [2018, 2020],
        "2018–2020": [2018, 2020],
    }
    expected |= {"2019–": [2019, None], "N/A": [None, None], "20": [None, None]}
    years = evaluate(
        lambda value: F.array(*map(F.year, text.parse_year_range(value))), expected
    )
    assert years == expected


def test_split_list_preserves_duplicates_and_whitespace(evaluate):
    expected = {
        "a, b,c": ["a", "b,c"],
        "a, a": ["a", "a"],
        "a,  b, ": ["a", " b", ""],
        "N/A": None,
    }
    assert evaluate(text.split_list, expected) == expected


def test_csv_parsing_stops_at_malformed_quotes(evaluate):
    long_field = 'x""' * 50_000
    expected = {
        " a ,,b": [" a ", "", "b"],
        '"a, ""b""",c\\,d"e': ['a, "b"', "c\\", 'd"e'],
        'a,"open,b': ["a"],
        'a,"shut"early,b': ["a"],
        f'a,"{long_field}",b': ["a", long_field.replace('""', '"'), "b"],
    }
    assert (
        evaluate(lambda line: F.slice(text.parse_csv_fields(line), 1, 3), expected)
        == expected
    )


def test_json_text_must_be_exactly_one_value(evaluate):
    expected = {
        ' {"b": 1, "a": 2, "a": 3} ': '{"a":3,"b":1}',
        "null": "null",
        "[]": "[]",
    }
    expected |= dict.fromkeys(
        ["", " ", "[1] x", "[1],[2]", "[1]]", "[1],[2]]", "[1", None]
    )
    expected |= dict.fromkeys(
        ["['a']", "NaN", "[01]", "[1,]", '[1],["end of text"]] junk']
    )
    assert (
        evaluate(lambda value: F.to_json(json_values.parse_value(value)), expected)
        == expected
    )


def test_parses_array_exceeding_variant_size_limit(spark):
    json_expr = "concat('[', repeat(concat('\"', repeat(string(id), 1000), '\",'), 140000), '0]')"
    assert (
        spark.range(1)
        .select(F.size(json_values.parse_array(F.expr(json_expr))))
        .first()[0]
        == 140001
    )


def test_means_round_half_away_from_zero(spark):
    cases = [
        (301, 2, 151),
        (-301, 2, -151),
        (4, 3, 1),
        (-5, 3, -2),
        (2**63 - 1, 2, 2**62),
    ]
    df = spark.createDataFrame(cases, "total long, n long, expected long")
    mean = numbers.rounded_mean(F.col("total"), F.col("n"))
    assert df.filter(~mean.eqNullSafe(F.col("expected"))).isEmpty()


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 44, 59)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.range(1).select(
            times.window_start(times.timestamp_ntz_literal(dst_gap_time), 15),
            times.to_utc(F.timestamp_seconds(F.lit(86400))),
        )
        assert tuple(df.first()) == (datetime(2024, 3, 10, 2, 30), datetime(1970, 1, 2))
