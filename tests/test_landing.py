"""Test ingestion of files from disk. All records, including malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from reelmart.queries import landing, landing_sql, staging
from reelmart.queries.shared_sql import DOCUMENTS
from reelmart.runtime.files import Folder
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
)

LOADED_AT = datetime(2024, 5, 5, 12)


@pytest.mark.parametrize("remove_loaded", [False, True])
def test_loaded_files_preserve_json_values(spark, awkward_dir, remove_loaded):
    file_contents = dict(
        run_sql(awkward_dir, "SELECT source_name, file_text FROM movie_detail_files")[1]
    )
    loaded = landing.load_detail_files(spark, awkward_dir, remove_loaded=remove_loaded)
    for name, response in collect_rows(loaded, "source_name", "response"):
        assert json.loads(response) == json.loads(file_contents[name])
    root = Path(Folder(spark, loaded.inputFiles()[0]).absolute_path()).parents[3]
    assert len(list(root.glob("inbox/**/part-*"))) == (
        0 if remove_loaded else len(file_contents)
    )


def test_staged_documents_preserve_json_values(spark, awkward_dir):
    expected = run_sql(
        awkward_dir, f"WITH {DOCUMENTS} SELECT title, doc FROM latest_documents"
    )[1]
    staged = collect_rows(
        staging.stage_latest_details(spark, awkward_dir), "title", "response"
    )
    assert {t: json.loads(doc) for t, doc in staged} == {
        t: json.loads(doc) for t, doc in expected
    }


def test_every_rejected_archive_row_has_an_error_message(spark, awkward_dir):
    rejected = landing.log_rejected_revenue_rows(spark, awkward_dir)
    expected = run_sql(awkward_dir, landing_sql.REJECTED_RECORDS)[1]
    assert_same_rows(
        collect_rows(rejected.filter("error <> ''").drop("error")), expected
    )
