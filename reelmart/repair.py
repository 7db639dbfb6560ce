"""Write a repaired copy of a star schema that violates its key constraints."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from reelmart.operators.merge import insert_missing, last_id
from reelmart.plans import repair
from reelmart.plans.star import extract_dates
from reelmart.reports.star_audits import find_constraint_violations
from reelmart.runtime.caching import run_concurrently
from reelmart.runtime.files import Folder

_CHECKED_TABLES = (*repair.MEMBER_COLUMNS, *repair.REFERENCES)


def _materialize_if_absent(
    folder: Folder, table: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write a table atomically unless an earlier attempt already wrote it, then read it back."""
    target = folder / f"{table}.parquet"
    if not target.exists():
        folder.publish(f"{table}.parquet", compute().write.format("parquet"))
    return folder.spark.read.parquet(target.path)


def _with_missing_dates(
    judged: DataFrame, movies: DataFrame, facts: DataFrame, run_at: datetime
) -> DataFrame:
    dates = repair.survivors(judged, "dim_dates")
    used_dates = extract_dates(movies, facts.selectExpr("date_id AS revenue_date"))
    return dates.unionByName(
        insert_missing(dates, used_dates, ["date_value"], run_at, last_id(judged))
    )


def repair_star(
    tables: Mapping[str, DataFrame], target: Folder, run_at: datetime
) -> DataFrame:
    """Write the six repaired tables to ``target`` and return each checked row's outcome.

    Duplicate dimension members are merged into the one with the lowest id, foreign keys are
    remapped, and missing dates are added. Facts and scores are deduplicated by key, keeping the
    most recently updated row. Their duplicates and orphans (no matching film or reviewer) go to
    ``target/quarantine``. The output is validated before returning and can initialize a new
    warehouse. Rerun to resume an interrupted repair.
    """
    spark = target.spark

    def classify_rows(table: str) -> DataFrame:
        classified = _materialize_if_absent(
            target / "outcomes", table, partial(repair.judge, tables, table)
        )
        _materialize_if_absent(
            target / "quarantine", table, partial(repair.set_aside, classified)
        )
        return classified

    outcomes = dict(
        zip(
            _CHECKED_TABLES,
            run_concurrently(
                spark, *(partial(classify_rows, name) for name in _CHECKED_TABLES)
            ),
        )
    )
    plans = {name: partial(repair.survivors, df, name) for name, df in outcomes.items()}
    movies = tables["dim_movies"]
    facts = plans["fact_revenues"]()
    plans["dim_dates"] = partial(
        _with_missing_dates, outcomes["dim_dates"], movies, facts, run_at
    )
    plans["dim_movies"] = lambda: movies
    repaired = run_concurrently(
        spark,
        *(partial(_materialize_if_absent, target, *plan) for plan in plans.items()),
    )

    if violation := find_constraint_violations(dict(zip(plans, repaired))).first():
        raise ValueError(
            f"the repaired star in {target.path} still breaks a key: {violation}"
        )
    columns = "id AS row_id", "outcome", "survivor_id", "member_id"
    reports = (
        df.selectExpr(f"'{name}' AS table_name", *columns)
        for name, df in outcomes.items()
    )
    return reduce(DataFrame.union, reports)
