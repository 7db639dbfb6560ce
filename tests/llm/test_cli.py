"""CLI tests. The pages, documents, chats, email address and token are synthetic."""

import json
from itertools import count

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelmart.llm.byte_pairs import get_vocabulary_path
from reelmart.llm.cli import main
from reelmart.llm.queries import PACKING_VOCABULARY
from tests.llm.corpus import documents, replace_random_words, prose
from tests.support import collect_rows

TOKEN = "3f9a0c71be54d28e6a17c90b4fd2e8a35b7c1d60"


@pytest.fixture
def new_folder(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def stored(new_folder):
    def write_parquet(df) -> str:
        df.write.parquet(path := new_folder())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_folder):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main([command, input_path, output_path := new_folder(), *options])
        return output_path

    return run_command


def test_commands_chain_from_pages_to_training_sequences(spark, stored, run):
    article = f"{prose(1, 200)} ann@mail.example"
    item = prose(2, 30)
    texts = [
        article,
        replace_random_words(article, 3, 1),
        "too short",
        f"{prose(4)} {item}",
    ]
    pages = [
        (i, "", f"<nav>Home</nav><article><p>{text}") for i, text in enumerate(texts)
    ]
    benchmark_path = stored(
        spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    tokenizer_path = get_vocabulary_path(PACKING_VOCABULARY)

    table_path = stored(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    for command, *options in [
        ["extract"],
        ["filter-quality"],
        ["deduplicate"],
        ["decontaminate", "--benchmark", benchmark_path],
        ["mask-personal-data"],
        ["pack", "--tokenizer", tokenizer_path, "--capacity=2048", "--end-id=50256"],
    ]:
        table_path = run(command, table_path, *options)

    (sequence,) = spark.read.parquet(table_path).collect()
    *token_ids, eos_id = np.frombuffer(sequence.ids, "<u4").tolist()
    assert (
        Tokenizer.from_file(tokenizer_path).decode(token_ids)
        == f"{prose(1, 200)} [EMAIL]"
    )
    assert (sequence.doc_ids, eos_id) == ([0], 50256)


def test_redacts_only_findings_confirmed_in_review(spark, stored, run):
    docs_path = stored(documents(spark, [f"token={TOKEN}"]))
    findings_df = spark.read.parquet(run("scan-secrets", docs_path))
    assert collect_rows(findings_df, "value", "is_secret") == [(TOKEN, True)]
    dismissed_df = findings_df.withColumn("is_secret", ~findings_df.is_secret)
    for reviewed_df, text in [
        (findings_df, "token=[REDACTED]"),
        (dismissed_df, f"token={TOKEN}"),
    ]:
        redacted_path = run(
            "redact-secrets", docs_path, "--reviewed", stored(reviewed_df)
        )
        assert collect_rows(spark.read.parquet(redacted_path)) == [(0, text)]


def test_identifies_languages_with_saved_model(spark, stored, run):
    labelled = [("the other thing", "en"), ("это другая вещь", "ru")]
    model_path = run(
        "fit-languages", stored(spark.createDataFrame(labelled, ["text", "lang"]))
    )
    output = run(
        "identify-languages",
        stored(documents(spark, ["вещь", "thing"])),
        "--model",
        model_path,
    )
    assert collect_rows(spark.read.parquet(output), "doc_id", "lang_pred") == [
        (0, "ru"),
        (1, "en"),
    ]


def test_preserves_raw_chat_lines_with_unknown_layout(spark, tmp_path, run):
    path = tmp_path / "chats.jsonl"
    path.write_text(json.dumps({"question": "Hi", "answer": "Hello"}) + "\nnot JSON\n")
    assert set(
        collect_rows(
            spark.read.parquet(run("format-chats", str(path))).drop("loss_spans")
        )
    ) == {
        ("question", None, "<turn user>\nHi</turn>\n<turn assistant>\nHello</turn>\n"),
        (None, "not JSON", None),
    }


def test_counts_tokens_and_rejects_existing_output_path(spark, tmp_path, stored, run):
    (tmp_path / "pieces.txt").write_text("a\n##b\n")
    path = stored(documents(spark, ["abb a"]))
    option = f"--vocabulary={tmp_path}/pieces.txt"
    assert collect_rows(spark.read.parquet(run("count-tokens", path, option))) == [
        (0, 2, 4, 0)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["count-tokens", path, path, option])
