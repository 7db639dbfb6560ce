"""Test each report on a small dataset against manually computed results.

All films and figures, including the malformed records, are synthetic test data.
"""

import json
from datetime import date, datetime

import pytest

from reelmart.queries import analytics, landing, quality, staging, star
from tests.awkward_data import write_tables
from tests.support import assert_same_rows, collect_rows

JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in (1, 2, 3, 4))
JUST_AFTER = datetime(2024, 2, 1, 0, 15)


def day(day_of_month: int) -> date:
    """Return the given day of May 2020. May 1 was a Friday."""
    return date(2020, 5, day_of_month)


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def make_file_rows(
    name: str, modified_at: datetime, loaded_at: datetime, *records: tuple
) -> list[dict]:
    lineage = {
        "source_name": name,
        "source_modified_date": modified_at,
        "stg_created_date": loaded_at,
    }
    return table(
        "id revenue_date title revenue",
        *records,
        theaters=1,
        distributor="N",
        **lineage,
    )


TABLES = {
    "revenue_files": table(
        "source_name arrived_at file_text",
        ("old", JAN, "head\na,2020-05-01,A,5,1,N\na,2020-05-02,A,x,1,N"),
        ("new", FEB, "head\n\na,2020-02-30,A,5,1,N"),
        ("bare", JUST_AFTER, "head"),
        source_modified_date=JAN,
    ),
    "movie_detail_files": table(
        "source_name file_text",
        ("good", '[{"APICallTitle": "Alpha", "Rated": "N/A"}, {"Rated": null}, 7]'),
        ("cut", '[{"APICallTitle": "Beta"}'),
        source_modified_date=JAN,
        arrived_at=JAN,
    ),
    "raw_revenues_per_day": [
        *make_file_rows(
            "feb", FEB, FEB, *(("a", day(n), "Alpha", 10) for n in (1, 2, 3, 4))
        ),
        *make_file_rows("feb", FEB, FEB, ("b", day(1), "Alpha", 3)),
        *make_file_rows(
            "mar", MAR, MAR, ("a", day(2), "Alpha", 12), ("a", day(7), "Alpha", 500)
        ),
        *make_file_rows(
            "jan", JAN, APR, ("a", day(3), "ALPHO", 15), ("c", day(1), "Beta", 4)
        ),
    ],
    "revenue_changes": table(
        "id revenue_date title change_action",
        ("a", day(1), "A", "DELETE"),
        ("a", day(1), "B", "INSERT"),
        ("a", day(8), "A", "DELETE"),
        ("a", day(8), "A", "INSERT"),
        refreshed_at=MAR,
    ),
    "detail_changes": table(
        "title response change_action refreshed_at",
        ("A", json.dumps({"Ratings": [{"Source": "X", "Value": "1"}]}), "INSERT", MAR),
    ),
    "dim_dates": table("id date_value", (1, day(1)), (2, day(8))),
    "dim_distributors": table("id distributor", (1, "N"), (2, "N")),
    "dim_movies_reviewers": table("id reviewer", (1, "X"), (2, "Y")),
    "dim_movies": table(
        "id title genre actors imdb_id boxoffice",
        (1, "A", ["Drama", "War", "War"], ["Bo"], "t1", 41),
        (2, "B", ["Drama"], ["Bo", "Cy"], "t2", 100),
        directors=["Di"],
        rated="R",
        release_date_id=day(1),
    ),
    "dim_reviews_results": table(
        "id movie_id reviewer_id score_percent",
        *[(1, 1, 1, 100), (2, 1, 2, 60), (3, 2, 1, 90), (4, 2, 2, 95), (5, 2, 9, -1)],
        updated_date=JAN,
    ),
    "fact_revenues": table(
        "id movie_id distributor_id date_id revenue",
        *[(1, 1, 1, day(1), 10), (2, 1, 2, day(1), 20), (3, 1, 1, day(8), 10)],
        *[(4, 2, None, day(8), 50), (5, 9, None, day(8), 10)],
        theaters_number=2,
        updated_date=JAN,
    ),
}

EXPECTED = {
    landing.recent_load_errors: [("new", 1, "revenue_date", FEB)],
    landing.file_load_report: [
        ("old", 2, 1, 1, 5, "partial", 2, "revenue"),
        ("new", 1, 0, 1, 0, "failed", 1, "revenue_date"),
        ("bare", 0, 0, 0, 0, "empty", None, None),
    ],
    landing.profile_detail_keys: [
        ("APICallTitle", 1, 1, 0, 0, 5),
        ("Rated", 2, 0, 1, 1, 3),
    ],
    quality.audit_staging_keys: [
        ("id_date", "a", day(2), 2, 2),
        ("id_date", "a", day(3), 2, 2),
        ("title_date", "Alpha", day(1), 2, 2),
    ],
    quality.reconcile_raw_to_facts: [
        (day(1), "superseded", 2, 25),
        (day(1), "collided", 1, 10),
        (day(1), "orphan", 1, 4),
        (day(1), "ready", 5, 535),
    ],
    quality.revenue_restatements: [("N", day(1), 7, 2, -3, 7, 31)],
    quality.superseded_file_report: [
        ("feb", 5, 1, 4, 0),
        ("mar", 2, 1, 2, 0),
        ("jan", 2, 1, 1, 1),
    ],
    quality.reporting_gaps: [("a", day(5), day(6), 2)],
    quality.flag_revenue_outliers: [("a", day(7), 500, 10.0, "high")],
    quality.missing_titles_report: [("Beta", 1, 1, 4, day(1), day(1))],
    quality.suggest_title_matches: [("ALPHO", "Alpha", 1)],
    quality.film_identity_groups: [
        ("Alpha", "ALPHO", 2, 2),
        ("ALPHO", "ALPHO", 2, 2),
        ("Beta", "Beta", 1, 1),
    ],
    quality.audit_star_keys: [
        *(("dim_distributors", row_id, "unique", "distributor") for row_id in (1, 2)),
        *(("fact_revenues", row_id, "unique", "movie_id,date_id") for row_id in (1, 2)),
        ("fact_revenues", 5, "foreign", "movie_id"),
        ("dim_reviews_results", 5, "foreign", "reviewer_id"),
    ],
    quality.stale_facts_report: [(1, "A", day(1), 10, MAR), (2, "A", day(1), 20, MAR)],
    quality.withdrawn_ratings_report: [(2, "A", "Y", 60, MAR)],
    quality.reconcile_boxoffice: [
        ("t1", 1, 41, 40, -1, "close"),
        ("t2", 1, 100, 50, -50, "under"),
    ],
    analytics.denormalize_star: [
        (1, day(1), 10, 2, "A", "R", "Drama", 0, "N", 80.0),
        (2, day(1), 20, 2, "A", "R", "Drama", 0, "N", 80.0),
        (3, day(8), 10, 2, "A", "R", "Drama", 7, "N", 80.0),
        (4, day(8), 50, 2, "B", "R", "Drama", 7, None, 92.5),
    ],
    analytics.distributor_market_share: [
        (day(1), None, 2, 60, 0.6, 1),
        (day(1), "N", 1, 40, 0.4, 2),
    ],
    analytics.weekly_box_office_chart: [
        (day(1), "A", 30, 1, None, None, 30),
        (day(8), "B", 50, 1, None, None, 50),
        (day(8), "A", 10, 2, 1, 30, 40),
    ],
    analytics.film_run_summary: [
        ("A", day(1), day(8), 2, 40, 30, day(1), 4, 4 / 3),
        ("B", day(8), day(8), 1, 50, 50, day(8), 2, 1.0),
    ],
    analytics.top_titles_per_genre_year: [
        ("Drama", 2020, 1, "B", 50),
        ("Drama", 2020, 2, "A", 40),
        ("War", 2020, 1, "A", 40),
    ],
    analytics.genre_rating_year_cube: [
        (bool(genre), bool(rated), bool(year), genre, rated, year, film_count, total)
        for genre, film_count, total in [
            (None, 2, 90),
            ("Drama", 2, 90),
            ("War", 1, 40),
        ]
        for rated in (None, "R")
        for year in (None, 2020)
    ],
    analytics.director_actor_revenues: [
        ("Di", "Bo", 2, 90, "B"),
        ("Di", "Cy", 1, 50, "B"),
    ],
    analytics.revenue_by_review_score: [
        ("X", 90, 2, 90, 45.0),
        ("Y", 60, 1, 40, 40.0),
        ("Y", 90, 1, 50, 50.0),
    ],
    analytics.reviewer_agreement: [("X", "Y", 2, 17.5, 22.5, -1.0)],
    staging.roll_back_revenue_loads: [
        *(("a", day(n), "Alpha", 10, 1, "N", "feb", FEB, "kept") for n in (1, 3, 4)),
        ("a", day(2), "Alpha", 10, 1, "N", "feb", FEB, "reverted"),
        ("a", day(7), *[None] * 6, "removed"),
        ("b", day(1), "Alpha", 3, 1, "N", "feb", FEB, "kept"),
        ("c", day(1), "Beta", 4, 1, "N", "jan", JAN, "kept"),
    ],
    star.repair_star_keys: [
        *(("dim_dates", n, "kept", n, None) for n in (1, 2)),
        *(("dim_movies_reviewers", n, "kept", n, None) for n in (1, 2)),
        ("dim_distributors", 1, "kept", 1, None),
        ("dim_distributors", 2, "duplicate", 1, None),
        *(("dim_reviews_results", n, "kept", n, 2 - n % 2) for n in (1, 2, 3, 4)),
        ("dim_reviews_results", 5, "orphan", None, None),
        ("fact_revenues", 1, "duplicate", 2, None),
        ("fact_revenues", 2, "repointed", 2, 1),
        ("fact_revenues", 3, "kept", 3, 1),
        ("fact_revenues", 4, "kept", 4, None),
        ("fact_revenues", 5, "orphan", None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    write_tables(data_dir := tmp_path_factory.mktemp("by-hand"), TABLES)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(ahead, folder, query):
    rows = ahead(lambda spark, query: collect_rows(query(spark, folder).drop("error")))
    assert_same_rows(rows, EXPECTED[query])
