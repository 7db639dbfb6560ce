"""The low-quality texts are synthetic test data."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.quality import (
    RULES,
    ProfileResult,
    QualityRule,
    assess_quality,
    drop_low_quality,
    order_rules,
    plan_cascade,
)
from reelmart.llm.quality_sql import QUALITY_MEASURES
from tests.llm.corpus import documents, get_executed_plan, prose, words
from tests.support import assert_same_rows, collect_rows

LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repetitive": " ".join([prose(2, 40)] * 2),
    "symbols": " ".join(f"{word}###" for word in words(3, 60)),
    "duplicate_lines": prose(4) + "\nagain" * 5,
    "word_length": " ".join(word * 4 for word in words(5, 60)),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": prose(6).upper(),
}


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, spark, small_dir, tmp_path) -> str:
    if request.param == "sample":
        return small_dir
    rng = random.Random(0)
    alphabet = [
        "a ",
        "b ",
        "a\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "🎬#",
        " ",
        "\n",
        "<|>\t",
        "\x1c",
    ]
    texts = [None, "", " \n \n", "a b", "a a a a", prose(0, 70_000) * 2]
    texts += ["".join(rng.choices(alphabet, k=length)) for length in range(200)]
    documents(spark, texts, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_quality_metrics_match_reference_sql(spark, corpus_dir):
    assessments = queries.assess_document_quality(spark, corpus_dir)
    with duckdb.connect() as connection:
        docs = queries.read_table(spark, corpus_dir, "documents")
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.execute(QUALITY_MEASURES).fetchall()
    rows = collect_rows(assessments)
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in rows)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(assessments))


def test_each_rule_rejects_its_low_quality_text_regardless_of_rule_order(spark):
    valid_rows = [(7, prose(7, 50)), (7, prose(7, 50)), (None, prose(8, 50_000))]
    docs = documents(
        spark,
        [*LOW_QUALITY_TEXTS.values(), (8, None), (9, ""), *valid_rows],
        clashing=True,
    )
    for cascade in (RULES, RULES[::-1], plan_cascade(docs)):
        reasons = [row[-1] for row in collect_rows(assess_quality(docs, cascade))]
        assert reasons == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
            "too_short",
            "too_short",
            None,
        ]
        filtered = drop_low_quality(docs, cascade)
        assert (
            filtered.columns == docs.columns
            and collect_rows(filtered, "doc_id", "text") == valid_rows
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metric: F.assert_true(metric("n_words") >= 50).isNotNull()
    )
    docs = documents(spark, ["short", prose(1)])
    assert collect_rows(drop_low_quality(docs, [RULES[0], raising_rule]), "doc_id") == [
        (1,)
    ]


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_documents():
    profile_results = [
        ProfileResult(50, [True, True, False, False], [500, 50, 100, 5]),
        ProfileResult(10, [False, False, True, False], [100, 10, 200, 1]),
        ProfileResult(40, [False] * 4, [400, 40, 800, 4]),
    ]
    ordered = order_rules(["twin", "cheap", "other", "idle"], profile_results)
    assert ordered == ["cheap", "other", "idle", "twin"]


def test_faster_rule_runs_first_when_rejections_are_equal(spark):
    slow_rule = QualityRule("slow", lambda metric: metric("n_repeat_words") > 0)
    fast_rule = QualityRule("quick", lambda metric: metric("n_words") > 0)
    assert (
        plan_cascade(
            documents(spark, [prose(1, 20_000) * 2] * 20), [slow_rule, fast_rule]
        )[0]
        == fast_rule
    )
