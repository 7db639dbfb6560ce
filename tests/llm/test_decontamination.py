"""Decontamination tests. The benchmark items and their leaked copies are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.alignment import smith_waterman
from reelmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import as_dict, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=20)


def local_alignment_score(a: list, b: list) -> int:
    dp = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal_score = dp[i, j] + (2 if x == y else -1)
            dp[i + 1, j + 1] = max(
                0, diagonal_score, dp[i, j + 1] - 1, dp[i + 1, j] - 1
            )
    return dp.max()


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(query, passage):
    score, start, end = smith_waterman(np.array(query), np.array(passage))
    assert (
        score
        == local_alignment_score(query, passage)
        == local_alignment_score(query, passage[start:end])
    )


def test_finds_edited_and_repeated_benchmark_copies(spark):
    item = prose(1, 40)
    words = item.split()
    leaks = [
        item.upper().replace(" ", ", "),
        replace_random_words(item, 2, 10),
        " ".join(
            f"{word} well" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(words[20:] + words[:20]),
        " ".join(words[5:19]),
        *[replace_random_words(item, 3, 8)] * 300,
    ]
    clean = [" ".join(words[:6]), " ".join(sorted(words)), ""]
    texts = [f"{prose(10, 30)} {text} {prose(11, 30)}" for text in leaks + clean]
    benchmark_df = spark.createDataFrame(
        [(7, item), (8, prose(4, 30))], BENCHMARK_SCHEMA
    )
    matches = collect_rows(find_contamination(documents(spark, texts), benchmark_df))
    assert [row[:2] for row in matches] == [(doc_id, 7) for doc_id in range(len(leaks))]
    assert matches[0][2:] == (80, 1.0, 30, 70)
    for doc_id in range(1, 7):
        assert matches[doc_id][2] == local_alignment_score(words, texts[doc_id].split())


def test_filters_edge_case_rows_by_text_not_id(spark):
    item, null_id_item = prose(1, 20), prose(2, 5)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    clean = [(1, None), (2, ""), (3, "two words"), (3, "two words"), (None, prose(3))]
    contaminated = [(3, item), (None, null_id_item), (4, f"{prose(4, 100_000)} {item}")]
    docs_df = documents(spark, clean + contaminated, clashing=True)
    result_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and collect_rows(result_df, "doc_id", "text") == clean
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_sample_contamination_report_matches_substring_search(spark, small_dir):
    def read_normalized(table: str, id_column: str) -> dict:
        texts = as_dict(queries.read_table(spark, small_dir, table), id_column, "text")
        return {
            key: "".join(filter(str.isalnum, text.lower()))
            for key, text in texts.items()
        }

    items = read_normalized("benchmark", "item_id").values()
    docs = read_normalized("documents", "doc_id")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    report_df = queries.report_benchmark_contamination(spark, small_dir)
    assert (
        any(expected.values())
        and as_dict(report_df, "doc_id", "contaminated") == expected
    )
