"""The documents, benchmark item and secret token are synthetic test data."""

import inspect
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm import queries
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import collect_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "folder"]
} | {"pipeline": corpus_pipeline.run}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = prose(1, 30)
    secret = "3f9a0c71be54d28e6a17c90b4fd2e8a35b7c1d60"
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, prose(4, 300)),
        (4, prose(4, 300)),
    ]
    rows += [
        (5, replace_random_words(prose(4, 300), 5, 2)),
        (6, f"{prose(6)} {benchmark_item}"),
        (7, prose(7, 30_000)),
    ]
    rows += [(8, f"{prose(8)} token={secret}"), (None, prose(9))]
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    docs = documents(spark, rows, clashing=True).withColumns(metadata_columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, benchmark_item)], TABLE_SCHEMAS["benchmark"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    work_dir = tmp_path / "work"
    plan = corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    outputs = {
        name: spark.read.parquet(str(work_dir / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert {
        name: {i for (i,) in collect_rows(df, "doc_id")} for name, df in outputs.items()
    } == {
        "quality_rules": {4, 5, 6, 7, 8, None},
        "near_dedup": {4, 6, 7, 8, None},
        **dict.fromkeys(["decontamination", "secret_scan", "packing"], {4, 7, 8, None}),
    }
    assert all(df.dtypes == docs.dtypes for df in list(outputs.values())[:-1])
    texts = collect_rows(outputs["secret_scan"], "text", "n_chars")
    assert len(texts) == 4 and all(
        secret not in text and len(text) == n for text, n in texts
    )
    assert (
        plan.groupBy("sequence_id").sum("length").agg(F.max("sum(length)")).first()[0]
        == 1024
    )


def test_resumes_from_stage_that_failed_mid_write(spark, tmp_path, monkeypatch):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []

    def run_pipeline(**conditions: str):
        def filter_stage(spark, docs, sf_dir, name: str):
            started_stages.append(name)
            return docs.filter(conditions[name])

        stages = [(name, partial(filter_stage, name=name)) for name in conditions]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline(first="doc_id > 0", second="assert_true(doc_id < 2) IS NULL")
    assert collect_rows(run_pipeline(first="doc_id > 0", second="doc_id < 2")) == [
        (1, "b")
    ]
    assert started_stages == ["first", "second", "second"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(folder / f"{table}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_results(ahead, empty_dir, name):
    assert ahead(lambda spark, name: JOBS[name](spark, empty_dir).collect()) == []
