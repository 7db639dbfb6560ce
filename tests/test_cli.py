import json

import pytest

from reelmart.cli import API_KEY_VARIABLE, main
from reelmart.queries import lookups_sql, marts_sql
from reelmart.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows, run_sql


def adopt(root: str, data_dir: str, *tables: str) -> None:
    options = (
        f"--{table.replace('_', '-')}={data_dir}/{table}.parquet" for table in tables
    )
    main(["adopt", root, *options])


def test_rank_on_imported_star_schema_matches_reference_sql(spark, small_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "ranking")
    adopt(root, small_dir, "fact_revenues", "dim_movies")
    main(["rebuild-marts", root, "--factors", "genre", "writer"])
    main(["rank", root, "writer", "--output", output])
    expected = [
        row
        for row in run_sql(small_dir, marts_sql.TOP_RANKINGS)[1]
        if row[0] == "writer"
    ]
    assert_same_rows(collect_rows(spark.read.parquet(output)), expected)


def test_fetch_with_limit_requests_first_titles_in_queue(spark, small_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    adopt(root, small_dir, "revenue_changes", "detail_changes", "dim_movies")
    path_options = (
        f"--details={tmp_path}/drop",
        f"--recorded={small_dir}/lookup_responses.parquet",
    )
    main(["fetch-details", root, *path_options, "--limit=7", "--faults-allowed=any"])
    queue = sorted(run_sql(small_dir, lookups_sql.LOOKUP_QUEUE)[1])
    requested_titles = collect_rows(Warehouse(spark, root).lookup_log.read(), "title")
    assert requested_titles == [(title,) for _, title in queue[:7]]


def test_outbox_lookup_requests_produce_landed_documents(spark, small_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    adopt(root, small_dir, "raw_revenues_per_day")
    path_options = (
        f"--details={tmp_path}/drop",
        f"--recorded={small_dir}/lookup_responses.parquet",
    )
    main(["request-lookups", root, "--limit=20", "--faults-allowed=any"])
    for _ in range(2):
        main(["serve-lookups", root, *path_options])
    warehouse = Warehouse(spark, root)
    payloads = (json.loads(file.read_text()) for file in tmp_path.glob("drop/*/part-*"))
    landed_titles = sorted(
        (document["APICallTitle"],) for documents in payloads for document in documents
    )
    assert warehouse.lookup_log.read().count() == 20
    assert landed_titles and landed_titles == collect_rows(
        warehouse.details.read(), "title"
    )


def test_query_writes_full_result(spark, small_dir, tmp_path):
    output = str(tmp_path / "actors")
    main(["query", "actors_revenues", small_dir, "--output", output])
    expected = run_sql(small_dir, marts_sql.ACTOR_MART)[1]
    assert_same_rows(collect_rows(spark.read.parquet(output)), expected)


@pytest.mark.parametrize(
    "arguments",
    [
        "rank warehouse budget",
        "rank warehouse genre --size 51",
        "query no_such_query tables",
        "fetch-details warehouse --details drop",
        "fetch-details warehouse --details drop --service https://films.invalid/",
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(monkeypatch, arguments):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
