"""Test that partition sizes stay bounded as raw revenue data grows. All rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart.plans.revenues import latest_revenues
from reelmart.queries import quality
from reelmart.sources.inputs import InputTables
from tests.support import collect_rows

ROW_COUNT = 400_000


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("bulky")
    raw_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "string(id div 100) AS id",
        "date_add(DATE '2020-01-01', int(id % 100)) AS revenue_date",
        "sha2(string(id), 256) AS title",
        "if(id = 50, 5000L, 100L) AS revenue",
    )
    raw_df.write.parquet(f"{data_dir}/raw_revenues_per_day.parquet")
    return str(data_dir)


@pytest.fixture
def one_core(spark):
    """Return a session that plans scans as if on one core, so splits depend only on input size."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture
def small_shares(monkeypatch) -> int:
    monkeypatch.setattr(
        "reelmart.operators.latest.ROWS_PER_SHARE", ROW_COUNT // 40, raising=False
    )
    return ROW_COUNT // 40


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_raw_revenues_are_scanned_in_small_splits(one_core, bulky_dir):
    assert (
        get_max_partition_rows(InputTables(one_core, bulky_dir)["raw_revenues_per_day"])
        < ROW_COUNT / 3
    )


def test_scan_respects_user_configured_split_size(one_core, bulky_dir):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        get_max_partition_rows(InputTables(one_core, bulky_dir)["raw_revenues_per_day"])
        == ROW_COUNT
    )


def test_outlier_detection_scans_in_small_splits(one_core, bulky_dir, monkeypatch):
    def checked_latest_revenues(raw_df):
        assert get_max_partition_rows(raw_df) < ROW_COUNT / 3
        return latest_revenues(raw_df)

    monkeypatch.setattr(quality, "latest_revenues", checked_latest_revenues)
    outliers_df = quality.flag_revenue_outliers(one_core, bulky_dir)
    assert collect_rows(outliers_df, "id", "revenue", "direction") == [
        ("0", 5000, "high")
    ]


def test_sort_partition_count_scales_with_row_count(spark, bulky_dir, small_shares):
    latest_df = latest_revenues(InputTables(spark, bulky_dir)["raw_revenues_per_day"])
    assert (
        latest_df.count() == ROW_COUNT
        and get_max_partition_rows(latest_df) < 2 * small_shares
    )


def test_outlier_detection_uses_single_shuffle(spark, bulky_dir, small_shares, capsys):
    outliers_df = quality.flag_revenue_outliers(spark, bulky_dir)
    outliers_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_rows(outliers_df, "id", "revenue", "direction") == [
        ("0", 5000, "high")
    ]


@pytest.mark.parametrize("run", ["flood", None])
def test_skewed_run_is_partially_deduplicated_before_shuffle(
    spark, bulky_dir, small_shares, capsys, run
):
    raw_df = InputTables(spark, bulky_dir)["raw_revenues_per_day"]
    numeric_id = F.col("id").cast("int")
    skewed_columns = {
        "id": F.when(numeric_id < 3000, run).otherwise(F.col("id")),
        "source_name": numeric_id,
    }
    latest_df = latest_revenues(raw_df.withColumns(skewed_columns))
    latest_df.explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )
    assert latest_df.count() == 1001 * 100
    assert (
        collect_rows(latest_df.filter(F.col("id").eqNullSafe(run)), "source_name")
        == [(2999,)] * 100
    )
